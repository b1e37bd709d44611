SELECT check_name, member, count(*) AS total_rows, count(value) AS non_null_rows,
       min(period) AS first_period, max(period) AS last_period, ${rounded_mean: value; 4} AS mean_value
FROM (
    SELECT 'cpi_by_country' AS check_name, country_code AS member, period, cpi_pct_yoy AS value
    FROM stored_retail
    WHERE sector_id = 'ALL'
    UNION ALL
    SELECT 'price_by_sector', sector_id, period, price_cents_kwh FROM stored_retail
)
GROUP BY check_name, member
