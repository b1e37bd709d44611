SELECT row_number() OVER (ORDER BY country_code) AS country_id, country_code, country_name,
       coalesce(region, 'Unknown') AS region, coalesce(income_group, 'Unknown') AS income_group,
       (SELECT count(*) FROM stored_macro f WHERE f.country_code = d.country_code) AS fact_rows
FROM economies d
