SELECT DISTINCT dataset, dense_rank() OVER (PARTITION BY dataset ORDER BY record_id)::INTEGER AS position,
       count(*) OVER (PARTITION BY dataset) AS row_count, record_id, period, area, value
FROM (
    SELECT 'generation' AS dataset, record_id, period, location AS area, generation AS value FROM generation_records
    UNION ALL SELECT 'retail', record_id, period, stateid, price FROM retail_records
    UNION ALL SELECT indicator, record_id, period_raw, country, value FROM indicator_records
)
QUALIFY position <= 3
