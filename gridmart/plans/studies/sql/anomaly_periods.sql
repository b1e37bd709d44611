WITH monthly AS (
    SELECT country_code, measure, period, avg(cell) AS value
    FROM stored_retail
    UNPIVOT INCLUDE NULLS (cell FOR measure IN (price_cents_kwh, cpi_pct_yoy, industrial_prod_usd, retail_sales_mwh))
    GROUP BY ALL
),
centred AS (SELECT *, avg(value) OVER (PARTITION BY country_code, measure) AS mean FROM monthly),
scaled AS (
    SELECT *, stddev_pop(coalesce(value, mean)) OVER (PARTITION BY country_code, measure) AS deviation FROM centred
)
SELECT country_code, measure, period, value, (value - mean) / deviation AS z
FROM scaled
WHERE deviation > 1e-9 * abs(mean) AND round(abs(z), 11) > 2
