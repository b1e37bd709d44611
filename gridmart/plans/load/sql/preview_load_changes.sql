-- uses: build_fact_retail, build_fact_generation, build_fact_macro
WITH sides AS (
    SELECT 'fact_retail' AS table_name, true AS is_new, * RENAME (sector_id AS member) FROM build_fact_retail
    UNION ALL BY NAME
    SELECT 'fact_retail' AS table_name, false AS is_new, * RENAME (sector_id AS member) FROM stored_retail
    UNION ALL BY NAME
    SELECT 'fact_generation' AS table_name, true AS is_new, * RENAME (fuel_type_id AS member) FROM build_fact_generation
    UNION ALL BY NAME
    SELECT 'fact_generation' AS table_name, false AS is_new, * RENAME (fuel_type_id AS member) FROM stored_generation
    UNION ALL BY NAME
    SELECT 'fact_macro' AS table_name, true AS is_new, '' AS member, * FROM build_fact_macro
    UNION ALL BY NAME
    SELECT 'fact_macro' AS table_name, false AS is_new, '' AS member, * FROM stored_macro
),
compared AS (
    SELECT table_name, period, country_code, member, bool_or(is_new) AS in_batch, bool_or(NOT is_new) AS is_stored,
           max(COLUMNS(* EXCLUDE (table_name, period, country_code, member, is_new))) FILTER (is_new) IS DISTINCT FROM
           max(COLUMNS(* EXCLUDE (table_name, period, country_code, member, is_new))) FILTER (NOT is_new)
    FROM sides
    WHERE (table_name, period) IN (SELECT (table_name, period) FROM sides WHERE is_new)
    GROUP BY table_name, period, country_code, member
)
SELECT table_name, period, country_code, member,
       CASE WHEN NOT is_stored THEN 'added' WHEN NOT in_batch THEN 'removed' ELSE 'revised' END AS change,
       string_agg(name, ',' ORDER BY name) FILTER (differs AND in_batch AND is_stored) AS changed_columns
FROM (
    UNPIVOT compared ON COLUMNS(* EXCLUDE (table_name, period, country_code, member, in_batch, is_stored))
    INTO NAME name VALUE differs
)
GROUP BY table_name, period, country_code, member, in_batch, is_stored
HAVING bool_or(differs) OR in_batch <> is_stored
