-- uses: home_price_and_production
WITH ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY country_code ORDER BY x)
               + (count(*) OVER (PARTITION BY country_code, x) - 1) / 2 AS rx,
           rank() OVER (PARTITION BY country_code ORDER BY y)
               + (count(*) OVER (PARTITION BY country_code, y) - 1) / 2 AS ry
    FROM home_price_and_production
    WHERE country_code IN (SELECT country_code FROM stored_countries WHERE income_group = 'High')
),
tests AS (
    SELECT country_code, n, r AS pearson_r, ${p_value: r; n - 2} AS pearson_p,
           rho AS spearman_r, ${p_value: rho; n - 2} AS spearman_p
    FROM (SELECT country_code, count(*) AS n, ${pearson: x; y} AS r, ${pearson: rx; ry} AS rho FROM ranked GROUP BY 1)
    WHERE n >= 5
)
SELECT *,
       CASE WHEN pearson_p < 0.001 THEN '***' WHEN pearson_p < 0.01 THEN '**' WHEN pearson_p < 0.05 THEN '*'
            ELSE 'ns' END AS significance,
       if(5 * least(count(*) FILTER (round(pearson_r, 4) < 0) OVER (), count(*) FILTER (pearson_p < 0.05) OVER ())
          >= 3 * count(*) OVER (), 'supported', 'not fully supported') AS verdict
FROM tests
