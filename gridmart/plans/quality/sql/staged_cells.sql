SELECT *, coalesce(cell, '') IN ('', 'NA', 'N/A', 'NaN') AS is_missing, ${number: cell} AS number
FROM (
    SELECT 'generation' AS dataset, column_name, cell
    FROM generation_records
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (record_id, extracted_at))))
    UNION ALL
    SELECT 'retail', column_name, cell
    FROM retail_records
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (record_id, extracted_at))))
    UNION ALL
    SELECT indicator, column_name, cell
    FROM indicator_records
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (period_raw, country, value))
)
