-- uses: monthly_fx_vs_price
WITH pairs AS (
    SELECT country_code, avg_exchange_rate AS x, avg_price_cents_kwh AS y FROM monthly_fx_vs_price
),
fits AS (
    SELECT country_code, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, ${pearson: x; y} AS r,
           sqrt((1 - r * r) * var_pop(y) / var_pop(x) / (count(*) - 2)) AS slope_se
    FROM pairs
    WHERE x + y IS NOT NULL
    GROUP BY country_code
    HAVING count(*) >= 3 AND r IS NOT NULL
)
SELECT country_code, n, slope, intercept, slope_se, r, ${p_value: r; n - 2} AS p,
       ${p_value: r; n - 2} < 0.05 AS is_significant,
       CASE WHEN r IS NULL THEN 'no test' WHEN round(r, 12) > 0.5 THEN 'strong' WHEN round(r, 12) > 0.3 THEN 'moderate'
            WHEN round(r, 12) < -0.3 THEN 'reversed' ELSE 'not supported' END AS verdict
FROM (SELECT country_code, count(x + y) AS n FROM pairs GROUP BY country_code) LEFT JOIN fits USING (country_code)
