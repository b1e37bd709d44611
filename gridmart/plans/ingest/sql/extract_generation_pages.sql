-- uses: page_records
SELECT request_id, position,
       record ->> 'period' AS period,
       record ->> 'location' AS location,
       record ->> 'sectorid' AS sectorid,
       record ->> 'fueltypeid' AS fueltypeid,
       ${number: (record ->> 'generation')} AS generation,
       record ->> 'generation-units' AS generation_units
FROM page_records
WHERE route = 'generation'
