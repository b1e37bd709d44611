-- uses: typed_generation
SELECT record_id, period, year(day)::INTEGER AS year, quarter(day)::INTEGER AS quarter, month(day)::INTEGER AS month,
       location AS location_id, sectorid AS sector_id, fueltypeid AS fuel_type_id,
       coalesce(fuel_name, 'Other') AS fuel_name, coalesce(fuel_category, 'Other') AS fuel_category,
       coalesce(is_renewable, false) AS is_renewable, net_generation_mwh
FROM typed_generation
LEFT JOIN fuel_codes f ON f.fuel_type_id = fueltypeid
WHERE net_generation_mwh >= 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY period, location, sectorid, fueltypeid, fuel_type_description, net_generation_mwh ORDER BY record_id
)
