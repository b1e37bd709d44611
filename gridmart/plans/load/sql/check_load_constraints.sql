WITH batch AS (
    SELECT 'fact_retail' AS source, period, stateid AS area, sectorid AS member FROM retail_records
    UNION ALL
    SELECT 'fact_generation', period, location, fueltypeid FROM generation_records WHERE ${number: sectorid} = 1
),
counts AS (
    SELECT table_name,
           count(source) - count(period) AS period_null,
           count(source) - count(area) AS area_null,
           count(source) - count(member) AS member_null,
           count(*) FILTER (len(period) > 7) AS period_length,
           count(*) FILTER (len(area) > 5) AS area_length,
           count(*) FILTER (len(member) > 5) AS member_length,
           count(period || area || member)
               - count(DISTINCT (period, area, member)) FILTER (period || area || member IS NOT NULL) AS duplicate_key
    FROM unnest(['fact_retail', 'fact_generation']) AS names(table_name) LEFT JOIN batch ON source = table_name
    GROUP BY table_name
)
SELECT *, max(violations) OVER (PARTITION BY table_name) = 0 AS loadable
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME rule VALUE violations)
