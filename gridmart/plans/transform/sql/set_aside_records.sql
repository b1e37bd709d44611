-- uses: typed_indicators
SELECT *,
       CASE WHEN ${month: period} IS NULL THEN 'bad_period' WHEN area IS NULL THEN 'no_area'
            WHEN coalesce(len(member), 0) NOT BETWEEN 1 AND 5 THEN 'bad_member' END AS reason
FROM (
    SELECT 'fact_retail' AS table_name, record_id, period, stateid AS area, sectorid AS member FROM retail_records
    UNION ALL
    SELECT 'fact_generation', record_id, period, location, fueltypeid
    FROM generation_records
    WHERE ${number: sectorid} = 1
)
WHERE reason IS NOT NULL
UNION
SELECT 'fact_macro', record_id, period_raw, country, indicator,
       if(record_id IN (SELECT record_id FROM typed_indicators WHERE period IS NULL), 'bad_period',
          if(country IS NULL, 'no_area', NULL)) AS reason
FROM indicator_records
WHERE reason IS NOT NULL
