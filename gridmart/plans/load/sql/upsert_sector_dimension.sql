-- uses: sectors
SELECT coalesce(n.sectorid, o.sector_id) AS sector_id,
       if(n.sectorid IS NULL, o.sector_name, n.sector_name) AS sector_name,
       CASE WHEN n.sectorid IS NULL THEN 'kept' WHEN o.sector_id IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM sectors o
FULL JOIN (
    SELECT * FROM retail_records
    WHERE len(sectorid) BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY sectorid ORDER BY record_id DESC) = 1
) n ON n.sectorid = o.sector_id
