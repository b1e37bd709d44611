-- uses: home_price_and_production
WITH tests AS (
    SELECT country_code, n, r, ${p_value: r; n - 2} AS p, if(r IS NULL, NULL, gradient) AS slope
    FROM (
        SELECT country_code, count(*) AS n, ${pearson: x; y} AS r, regr_slope(y, x) AS gradient
        FROM home_price_and_production
        GROUP BY country_code
    )
    WHERE n >= 5
)
SELECT *, CASE WHEN r < 0 THEN 'negative' WHEN r >= 0 THEN 'positive' END AS direction,
       CASE WHEN p < 0.001 THEN '***' WHEN p < 0.01 THEN '**' WHEN p < 0.05 THEN '*' ELSE 'ns' END AS significance,
       CASE WHEN 8 * count(*) FILTER (round(r, 4) < 0) OVER () >= 5 * count(*) OVER ()
                 AND 8 * count(*) FILTER (p < 0.05) OVER () >= 3 * count(*) OVER () THEN 'supported'
            WHEN 8 * count(*) FILTER (round(r, 4) < 0) OVER () >= 3 * count(*) OVER () THEN 'partial'
            ELSE 'not supported' END AS verdict
FROM tests
