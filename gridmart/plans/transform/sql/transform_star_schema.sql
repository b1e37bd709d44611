-- uses: sectors, build_fact_retail, build_fact_generation, build_fact_macro
WITH counts AS (
    UNPIVOT (SELECT 'dim_time' AS table_name, count(*) AS row_count, count(nullif(COLUMNS(*)::VARCHAR, ''))
             FROM (SELECT * EXCLUDE (period_date, quarter_label) FROM calendar))
    ON COLUMNS(* EXCLUDE (table_name, row_count))
),
more AS (
    SELECT 'dim_sector' AS table_name, count(*) AS row_count, count(nullif(COLUMNS(*)::VARCHAR, '')) FROM sectors
    UNION ALL BY NAME
    SELECT 'dim_fuel_type' AS table_name, count(*) AS row_count, count(nullif(COLUMNS(*)::VARCHAR, ''))
    FROM (SELECT 1 AS fuel_id, * EXCLUDE (is_core) FROM fuel_codes WHERE is_core)
    UNION ALL BY NAME
    SELECT 'dim_country' AS table_name, count(*) AS row_count,
           count(nullif(coalesce(COLUMNS(*)::VARCHAR, 'Unknown'), ''))
    FROM (SELECT 1 AS country_id, * FROM economies)
    UNION ALL BY NAME
    SELECT 'fact_retail' AS table_name, count(*) AS row_count, count(nullif(COLUMNS(*)::VARCHAR, ''))
    FROM build_fact_retail
    UNION ALL BY NAME
    SELECT 'fact_generation' AS table_name, count(*) AS row_count, count(nullif(COLUMNS(*)::VARCHAR, ''))
    FROM build_fact_generation
    UNION ALL BY NAME
    SELECT 'fact_macro' AS table_name, count(*) AS row_count, count(nullif(COLUMNS(*)::VARCHAR, ''))
    FROM build_fact_macro
)
SELECT table_name, name AS column_name, row_count, row_count - value AS null_count
FROM (FROM counts UNION ALL FROM (UNPIVOT more ON COLUMNS(* EXCLUDE (table_name, row_count))))
