-- uses: extract_retail_pages, extract_generation_pages, stage_indicator_files
WITH arrivals AS (
    SELECT 'fact_retail' AS table_name, ${month: r.period} AS period, stateid AS country_code, sectorid AS member,
           revenue AS measure, request_id AS delivery, position
    FROM extract_retail_pages r
    UNION ALL
    SELECT 'fact_generation', ${month: g.period}, location, fueltypeid, generation, request_id, position
    FROM extract_generation_pages g
    WHERE ${number: sectorid} = 1
    UNION ALL
    SELECT 'fact_macro', period, country_code, indicator, value, file_id, line_no
    FROM stage_indicator_files
    WHERE indicator = 'cpi'
),
batch AS (
    SELECT table_name, period, country_code, measure, true AS replaced
    FROM arrivals
    WHERE period IS NOT NULL AND len(member) BETWEEN 1 AND 5 AND country_code IN (SELECT country_code FROM economies)
    QUALIFY row_number() OVER (PARTITION BY table_name, period, country_code, member ORDER BY delivery, position) = 1
),
stored AS (
    SELECT 'fact_retail' AS table_name, period, country_code, revenue_million_usd, false FROM stored_retail
    UNION ALL SELECT 'fact_generation', period, country_code, net_generation_mwh, false FROM stored_generation
    UNION ALL SELECT 'fact_macro', period, country_code, cpi_pct_yoy, false FROM stored_macro
)
SELECT table_name, period, count(*) AS row_count, count(DISTINCT country_code) AS economy_count,
       sum(measure) AS measure_sum, replaced
FROM (FROM batch UNION ALL FROM stored ANTI JOIN batch USING (table_name, period))
GROUP BY ALL
