-- uses: staged_cells
SELECT dataset, count(*) AS row_count, column_name,
       CASE WHEN bool_and(is_missing) THEN 'empty'
            WHEN bool_or(number IS NULL AND NOT is_missing) THEN 'text'
            WHEN bool_or(regexp_matches(cell, '[.eE]')) THEN 'decimal'
            ELSE 'integer' END AS inferred_type
FROM staged_cells
GROUP BY dataset, column_name
