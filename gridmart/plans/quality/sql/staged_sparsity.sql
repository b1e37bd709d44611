-- uses: staged_cells
SELECT dataset, max(cells) AS row_count, count(*)::INTEGER AS column_count, sum(cells)::BIGINT AS total_cells,
       sum(missing)::BIGINT AS missing_cells, 100 * sum(missing) / sum(cells) AS sparsity_pct,
       count(*) FILTER (is_numeric)::INTEGER AS numeric_columns
FROM (
    SELECT dataset, column_name, count(*) AS cells, count(*) FILTER (is_missing) AS missing,
           bool_and(is_missing OR number IS NOT NULL) AS is_numeric
    FROM staged_cells
    GROUP BY ALL
)
GROUP BY dataset
