-- uses: dated_generation
SELECT country_code, year, quarter, ${units: coalesce(net_generation_mwh, 0)} AS units,
       if(fuel_category = 'Fossil', units, 0) AS fossil_units,
       if(fuel_category = 'Nuclear', units, 0) AS nuclear_units,
       if(fuel_category = 'Renewable', units, 0) AS renewable_units,
       units - fossil_units - nuclear_units - renewable_units AS other_units
FROM dated_generation
