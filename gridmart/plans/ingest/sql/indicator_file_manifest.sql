-- uses: indicator_file_lines
SELECT file_id, file_name, coalesce(strlen(content), 0) AS size_bytes,
       coalesce(column_count, 0)::INTEGER AS column_count, coalesce(row_count, 0) AS row_count, first_label, last_label
FROM indicator_files
LEFT JOIN (
    SELECT file_id, max(len(fields)) FILTER (line_no = 0) AS column_count, count(*) - 1 AS row_count,
           nullif(arg_min(fields[1], line_no) FILTER (line_no > 0), '') AS first_label,
           nullif(arg_max(fields[1], line_no) FILTER (line_no > 0), '') AS last_label
    FROM indicator_file_lines
    GROUP BY file_id
) USING (file_id)
