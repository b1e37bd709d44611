-- uses: loadable_generation
SELECT * EXCLUDE (time_id, year, record_id)
FROM loadable_generation
QUALIFY row_number() OVER (PARTITION BY period, fuel_type_id, country_code ORDER BY extracted_at DESC, record_id) = 1
