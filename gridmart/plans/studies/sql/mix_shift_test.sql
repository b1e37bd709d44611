-- uses: monthly_energy_mix
WITH correlations AS (
    SELECT country_code, pair, count(*) AS n,
           CASE WHEN n >= 3 AND least(max(x) - min(x), max(y) - min(y)) >= 1e-9 THEN ${pearson: x; y} END AS r
    FROM (
        SELECT country_code, unnest([1, 2, 3]) AS pair, unnest([renewable_share, renewable_share, fossil_share]) AS x,
               unnest([cpi_volatility, cpi_pct_yoy, cpi_volatility]) AS y
        FROM monthly_energy_mix
        WHERE renewable_share + cpi_volatility IS NOT NULL
    )
    WHERE x IS NOT NULL
    GROUP BY country_code, pair
),
changes AS (
    SELECT country_code,
           round(last(renewable ORDER BY year) - first(renewable ORDER BY year), 2) AS renewable_change,
           round(last(fossil ORDER BY year) - first(fossil ORDER BY year), 2) AS fossil_change
    FROM (
        SELECT country_code, period[:4] AS year,
               ${rounded: avg(renewable_share); 2} AS renewable, ${rounded: avg(fossil_share); 2} AS fossil
        FROM monthly_energy_mix
        GROUP BY 1, 2
    )
    GROUP BY country_code
)
SELECT e.country_code, coalesce(a.n, 0) AS n, a.r AS r_renewable_volatility, ${p_value: a.r; a.n - 2} AS p,
       b.r AS r_renewable_cpi, c.r AS r_fossil_volatility, renewable_change, fossil_change,
       CASE WHEN renewable_change > 0 AND a.r < 0 AND ${p_value: a.r; a.n - 2} < 0.05 THEN 'supported'
            WHEN renewable_change > 0 THEN 'partial' ELSE 'not supported' END AS verdict
FROM changes e
LEFT JOIN correlations a ON a.country_code = e.country_code AND a.pair = 1
LEFT JOIN correlations b ON b.country_code = e.country_code AND b.pair = 2
LEFT JOIN correlations c ON c.country_code = e.country_code AND c.pair = 3
