-- uses: calendar, sectors
SELECT *
FROM (SELECT * EXCLUDE (time_id, year) FROM stored_retail)
JOIN calendar USING (period)
JOIN sectors USING (sector_id)
