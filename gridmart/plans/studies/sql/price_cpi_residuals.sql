WITH pairs AS (
    SELECT country_code, period, m.cpi_pct_yoy AS x, r.price_cents_kwh AS y
    FROM stored_retail r JOIN stored_macro m USING (country_code, period)
    WHERE sector_id = 'ALL' AND x IS NOT NULL AND y IS NOT NULL
)
SELECT *, y - intercept - slope * x AS residual
FROM pairs
JOIN (
    SELECT country_code, count(*) AS n, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
           pow(${pearson: x; y}, 2) AS r_squared
    FROM pairs
    GROUP BY country_code
    HAVING r_squared < 1 - 1e-12
) USING (country_code)
