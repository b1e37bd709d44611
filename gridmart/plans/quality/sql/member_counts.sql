SELECT dimension, member, count(*) AS row_count,
       row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, member) AS position,
       count(*) OVER (PARTITION BY dimension) AS member_total
FROM (
    SELECT 'sector' AS dimension, sector_id AS member FROM stored_retail
    UNION ALL SELECT 'fuel_category', fuel_category FROM stored_generation
    UNION ALL SELECT 'country', country_code FROM stored_macro
)
WHERE member IS NOT NULL
GROUP BY dimension, member
