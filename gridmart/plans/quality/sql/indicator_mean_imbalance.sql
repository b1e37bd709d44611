-- uses: typed_indicators
SELECT *, if(min(mean_value) OVER w <= 0, 'infinity'::DOUBLE,
             max(mean_value) OVER w / min(mean_value) OVER w) AS max_min_ratio
FROM (
    SELECT indicator, country, ${exact_sum: value} / count(value) AS mean_value
    FROM typed_indicators
    WHERE country IS NOT NULL
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY indicator)
