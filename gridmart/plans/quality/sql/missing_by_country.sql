SELECT indicator, country, count(*) AS row_count,
       count(*) FILTER (coalesce(value, '') IN ('', 'NA', 'N/A', 'NaN')) AS missing_count,
       100 * missing_count / row_count AS missing_pct
FROM indicator_records
WHERE country IS NOT NULL
GROUP BY indicator, country
HAVING missing_count > 0
