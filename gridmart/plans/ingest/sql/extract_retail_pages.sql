-- uses: page_records
SELECT request_id, position,
       record ->> 'period' AS period,
       record ->> 'stateid' AS stateid,
       record ->> 'sectorid' AS sectorid,
       record ->> 'sectorName' AS sector_name,
       ${number: (record ->> 'sales')} AS sales,
       ${number: (record ->> 'price')} AS price,
       ${number: (record ->> 'revenue')} AS revenue
FROM page_records
WHERE route = 'retail'
