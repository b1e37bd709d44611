-- uses: indicator_file_lines
WITH headers AS (
    SELECT file_id, generate_subscripts(fields, 1) AS position, trim(unnest(fields), ' ') AS country_name
    FROM indicator_file_lines
    WHERE line_no = 0
),
kept AS (
    SELECT file_id, country_code, country_name, min(position) AS position
    FROM headers JOIN economies USING (country_name)
    GROUP BY ALL
)
SELECT file_id, line_no, indicator, period, country_code, country_name, ${number: fields[position]} AS value
FROM indicator_file_lines JOIN kept USING (file_id)
WHERE line_no > 0 AND period BETWEEN '2022-01' AND '2024-12'
