-- uses: sectors, build_fact_retail, build_fact_generation, build_fact_macro
-- A row's unit is what a load replaces at once: a dimension's key, or a fact's month.
WITH batch AS (
    SELECT 'dim_time' AS table_name, period AS unit FROM calendar
    UNION ALL SELECT 'dim_sector', sector_id FROM sectors
    UNION ALL SELECT 'dim_fuel_type', fuel_type_id FROM fuel_codes WHERE is_core
    UNION ALL SELECT 'dim_country', country_code FROM economies
    UNION ALL SELECT 'fact_retail', period FROM build_fact_retail
    UNION ALL SELECT 'fact_generation', period FROM build_fact_generation
    UNION ALL SELECT 'fact_macro', period FROM build_fact_macro
),
stored AS (
    SELECT 'dim_country' AS table_name, country_code AS unit FROM stored_countries
    UNION ALL SELECT 'fact_retail', period FROM stored_retail
    UNION ALL SELECT 'fact_generation', period FROM stored_generation
    UNION ALL SELECT 'fact_macro', period FROM stored_macro
)
SELECT *, rows_before - rows_replaced + batch_rows AS rows_after
FROM (
    SELECT name AS table_name,
           (SELECT count(*) FROM stored s WHERE s.table_name = name) AS rows_before,
           (SELECT count(*) FROM batch b WHERE b.table_name = name) AS batch_rows,
           (SELECT count(*) FROM stored s SEMI JOIN batch USING (table_name, unit)
            WHERE s.table_name = name) AS rows_replaced
    FROM unnest([
        'dim_time', 'dim_sector', 'dim_fuel_type', 'dim_country', 'fact_retail', 'fact_generation', 'fact_macro'
    ]) AS names(name)
)
