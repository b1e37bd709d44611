WITH filled AS (
    SELECT country_code, period, measure, value, coalesce(value, avg(value) OVER w) AS figure,
           count(value) OVER w > 10 AND min(value) OVER w < max(value) OVER w AS is_usable
    FROM stored_retail
    UNPIVOT INCLUDE NULLS (value FOR measure IN (price_cents_kwh, cpi_pct_yoy, industrial_prod_usd, unemployment_rate))
    WHERE sector_id = 'ALL'
    WINDOW w AS (PARTITION BY country_code, measure)
)
SELECT country_code, period, measure,
       CASE WHEN is_usable THEN coalesce((value - avg(figure) OVER w) / stddev_pop(figure) OVER w, 0) END AS z
FROM filled
WINDOW w AS (PARTITION BY country_code, measure)
