WITH cells AS (
    SELECT country_code, period, unnest(range(8)) AS position, unnest(figures) AS value,
           unnest([
               'price_cents_kwh', 'retail_sales_mwh', 'revenue_million_usd', 'cpi_pct_yoy',
               'gdp_current_usd_mn', 'industrial_prod_usd', 'unemployment_rate', 'exchange_rate_lcu_usd'
           ]) AS measure
    FROM (SELECT *, [*COLUMNS(* EXCLUDE (period, time_id, sector_id, country_code, year))] AS figures
          FROM stored_retail)
    WHERE sector_id = 'ALL' AND list_count(figures) = 8
)
SELECT country_code, a.measure AS measure_a, b.measure AS measure_b, count(*) AS n, ${pearson: a.value; b.value} AS r
FROM cells a JOIN cells b USING (country_code, period)
WHERE a.position > b.position
GROUP BY country_code, a.measure, b.measure
