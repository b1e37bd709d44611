-- uses: loadable_generation
SELECT * EXCLUDE (record_id, extracted_at)
FROM loadable_generation
QUALIFY row_number() OVER (PARTITION BY period, fuel_type_id, country_code ORDER BY record_id) = 1
