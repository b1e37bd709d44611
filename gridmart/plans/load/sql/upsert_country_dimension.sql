SELECT country_id, country_id AS stored_id, country_code, country_name, region, income_group, 'kept' AS change
FROM stored_countries ANTI JOIN economies USING (country_code)
UNION ALL
SELECT coalesce(country_id, (SELECT greatest(max(country_id), 0) FROM stored_countries)
                            + row_number() OVER (PARTITION BY country_id ORDER BY country_code)),
       country_id, country_code, e.country_name, coalesce(e.region, 'Unknown'), coalesce(e.income_group, 'Unknown'),
       if(country_id IS NULL, 'inserted', 'updated')
FROM economies e LEFT JOIN stored_countries USING (country_code)
