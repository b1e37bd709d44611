-- uses: typed_indicators
SELECT e.indicator, country_code, count(record_id) AS row_count, count(DISTINCT period) AS month_count,
       min(period) AS first_period, max(period) AS last_period, count(record_id) = 0 AS is_absent
FROM (SELECT *, unnest(['cpi', 'gdp', 'industrial', 'unemployment', 'exchange_rate']) AS indicator FROM economies) e
LEFT JOIN typed_indicators r ON r.indicator = e.indicator AND r.country = e.country_name
GROUP BY ALL
