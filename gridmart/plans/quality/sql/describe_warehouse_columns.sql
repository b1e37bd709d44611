SELECT table_name, column_name, position::INTEGER AS ordinal_position,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
       column_name NOT IN ('country_id', 'country_code', 'period', 'sector_id', 'fuel_type_id') AS is_nullable
FROM (
    SELECT 'stored_countries' AS table_name, row_number() OVER () AS position, * FROM (DESCRIBE stored_countries)
    UNION ALL SELECT 'stored_retail', row_number() OVER (), * FROM (DESCRIBE stored_retail)
    UNION ALL SELECT 'stored_generation', row_number() OVER (), * FROM (DESCRIBE stored_generation)
    UNION ALL SELECT 'stored_macro', row_number() OVER (), * FROM (DESCRIBE stored_macro)
)
