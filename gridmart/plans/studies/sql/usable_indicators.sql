SELECT country_code, count(*) AS row_count, measure, count(value) AS value_count,
       count(DISTINCT value) > 1 AS varies, value_count > 10 AND varies AS is_usable
FROM stored_retail
UNPIVOT INCLUDE NULLS (value FOR measure IN (price_cents_kwh, cpi_pct_yoy, industrial_prod_usd, unemployment_rate))
WHERE sector_id = 'ALL'
GROUP BY country_code, measure
