-- uses: calendar
SELECT *,
       CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month <= 5 THEN 'Spring'
            WHEN month <= 8 THEN 'Summer' ELSE 'Fall' END AS season,
       (SELECT count(*) FROM stored_retail f WHERE f.period = c.period) AS fact_rows
FROM calendar c
