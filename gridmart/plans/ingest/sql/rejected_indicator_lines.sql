-- uses: indicator_file_lines
SELECT file_id, line_no, indicator, fields[1] AS label
FROM indicator_file_lines
WHERE line_no > 0 AND period IS NULL
