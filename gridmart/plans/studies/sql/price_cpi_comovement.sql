-- uses: home_price_and_inflation
WITH tests AS (
    SELECT *, ${p_value: r; n - 2} AS p
    FROM (SELECT country_code, count(*) AS n, ${pearson: x; y} AS r FROM home_price_and_inflation GROUP BY country_code)
    WHERE n >= 5
)
SELECT *, CASE WHEN r < 0 THEN 'negative' WHEN r >= 0 THEN 'positive' END AS direction,
       CASE WHEN p < 0.001 THEN '***' WHEN p < 0.01 THEN '**' WHEN p < 0.05 THEN '*' ELSE 'ns' END AS significance,
       CASE WHEN 8 * count(*) FILTER (round(r, 4) > 0) OVER () < 5 * count(*) OVER () THEN 'not supported'
            WHEN 2 * count(*) FILTER (p < 0.05) OVER () >= count(*) OVER () THEN 'supported'
            WHEN 4 * count(*) FILTER (p < 0.05) OVER () >= count(*) OVER () THEN 'partial'
            ELSE 'not supported' END AS verdict
FROM tests
