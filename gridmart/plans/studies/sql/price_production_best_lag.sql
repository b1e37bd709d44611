-- uses: home_price_and_production
WITH changes AS (
    SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY period) AS position
    FROM (
        SELECT country_code, period,
               (x / nullif(lag(x) OVER w, 0) - 1) * 100 AS dx, (y / nullif(lag(y) OVER w, 0) - 1) * 100 AS dy
        FROM home_price_and_production
        WINDOW w AS (PARTITION BY country_code ORDER BY period)
    )
    WHERE dx + dy IS NOT NULL
),
best AS (
    SELECT country_code, b.position - a.position AS delay, count(*) AS n, ${pearson: a.dx; b.dy} AS rho
    FROM changes a JOIN changes b USING (country_code)
    WHERE b.position - a.position BETWEEN 0 AND 3
    GROUP BY country_code, delay
    HAVING n >= 5 AND round(rho, 12) <> 0
    QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY round(abs(rho), 12) DESC, delay) = 1
),
tests AS (
    SELECT country_code, coalesce(delay, 0)::INTEGER AS best_lag, coalesce(rho, 0) AS r,
           coalesce(${p_value: rho; n - 2}, 1) AS p
    FROM (SELECT country_code FROM home_price_and_production GROUP BY country_code HAVING count(*) >= 10)
    LEFT JOIN best USING (country_code)
)
SELECT *,
       CASE WHEN 8 * count(*) FILTER (round(r, 4) < 0) OVER () >= 5 * count(*) OVER ()
                 AND 8 * count(*) FILTER (p < 0.05) OVER () >= 3 * count(*) OVER () THEN 'supported'
            WHEN 8 * count(*) FILTER (round(r, 4) < 0) OVER () >= 3 * count(*) OVER () THEN 'partial'
            ELSE 'not supported' END AS verdict
FROM tests
