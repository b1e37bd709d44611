SELECT country_code, period,
       (4 - list_count([price_cents_kwh, cpi_pct_yoy, industrial_prod_usd, unemployment_rate]))::INTEGER AS gap_count,
       coalesce(price_cents_kwh, avg(price_cents_kwh) OVER w) AS price_cents_kwh,
       coalesce(cpi_pct_yoy, avg(cpi_pct_yoy) OVER w) AS cpi_pct_yoy,
       coalesce(industrial_prod_usd, avg(industrial_prod_usd) OVER w) AS industrial_prod_usd,
       coalesce(unemployment_rate, avg(unemployment_rate) OVER w) AS unemployment_rate
FROM stored_retail
WHERE sector_id = 'ALL'
WINDOW w AS (PARTITION BY country_code)
