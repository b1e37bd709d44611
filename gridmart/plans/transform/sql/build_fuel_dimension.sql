SELECT row_number() OVER (ORDER BY fuel_type_id) AS fuel_id, * EXCLUDE (is_core),
       (SELECT count(*) FROM stored_generation f WHERE f.fuel_type_id = d.fuel_type_id) AS fact_rows
FROM fuel_codes d
WHERE is_core
