WITH split AS (
    SELECT file_id, indicator,
           [line FOR line IN string_split_regex(regexp_replace(content, '^' || chr(65279), ''), '\r?\n')
            IF line <> ''] AS lines
    FROM indicator_files
),
lines AS (
    SELECT file_id, indicator, unnest(range(len(lines)))::INTEGER AS line_no, unnest(lines) AS line FROM split
)
SELECT file_id, indicator, line_no,
       [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields,
       trim(fields[1], ' ') AS label,
       CASE WHEN regexp_full_match(label, '\d{4}M(0?[1-9]|1[0-2])') THEN label[:4] || '-' || lpad(label[6:], 2, '0')
            WHEN regexp_full_match(label, '\d{4}(\.0)?') THEN label[:4] || '-01' END AS period
FROM lines
