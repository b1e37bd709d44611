-- uses: calendar, typed_generation
SELECT period, time_id, fueltypeid AS fuel_type_id, location AS country_code,
       coalesce(fuel_name, 'Other') AS fuel_name, coalesce(fuel_category, 'Other') AS fuel_category,
       coalesce(is_renewable, false) AS is_renewable, net_generation_mwh, year(day)::INTEGER AS year,
       record_id, extracted_at
FROM typed_generation
LEFT JOIN calendar USING (period)
LEFT JOIN fuel_codes f ON f.fuel_type_id = fueltypeid AND f.is_core
WHERE period IS NOT NULL AND producer = 1 AND len(fueltypeid) BETWEEN 1 AND 5
  AND location IN (SELECT country_code FROM economies)
