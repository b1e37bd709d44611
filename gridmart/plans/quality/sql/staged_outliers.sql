-- uses: staged_cells, typed_indicators
-- Outliers per measure and per country. Eighths of a unit keep quartiles and fences whole numbers.
WITH numbers AS (
    SELECT *, 8 * ${units: value} AS eighths
    FROM (
        SELECT 'measure' AS scope, dataset, column_name AS member, number AS value
        FROM staged_cells
        WHERE column_name IN ('generation', 'sales', 'price', 'revenue', 'value')
        UNION ALL
        SELECT 'country', indicator, country, value FROM typed_indicators WHERE country IS NOT NULL
    )
    WHERE value IS NOT NULL
),
fences AS (
    SELECT scope, dataset, member, n,
           (sorted[(n - 1) // 4 + 1] * (4 - (n - 1) % 4) + sorted[(n + 2) // 4 + 1] * ((n - 1) % 4)) // 4 AS low,
           (sorted[3 * (n - 1) // 4 + 1] * (4 - 3 * (n - 1) % 4)
            + sorted[3 * n // 4 + 1] * (3 * (n - 1) % 4)) // 4 AS high,
           low - 3 * (high - low) // 2 AS lowest,
           high + 3 * (high - low) // 2 AS highest
    FROM (SELECT scope, dataset, member, count(*) AS n, list(eighths ORDER BY eighths) AS sorted
          FROM numbers GROUP BY ALL)
)
SELECT scope, dataset, member, n, low / 8e12 AS q1, high / 8e12 AS q3,
       lowest / 8e12 AS lower_fence, highest / 8e12 AS upper_fence,
       count(outlier) AS outlier_count, 100 * count(outlier) / n AS outlier_pct,
       min(outlier) AS min_outlier, max(outlier) AS max_outlier
FROM (
    SELECT *, CASE WHEN eighths NOT BETWEEN lowest AND highest THEN value END AS outlier
    FROM numbers JOIN fences USING (scope, dataset, member)
)
GROUP BY scope, dataset, member, n, low, high, lowest, highest
