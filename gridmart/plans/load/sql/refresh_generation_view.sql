-- uses: calendar
SELECT period, period[:4]::INTEGER AS year, quarter, fuel_type_id, fuel_name, fuel_category, is_renewable,
       sum(net_generation_mwh) AS total_generation_mwh, count(*) AS record_count
FROM stored_generation LEFT JOIN calendar USING (period)
GROUP BY ALL
