-- uses: staged_cells
SELECT dataset, column_name, count(*) FILTER (is_missing) AS missing_count,
       100 * missing_count / count(*) AS missing_pct
FROM staged_cells
GROUP BY dataset, column_name
HAVING missing_count > 0
