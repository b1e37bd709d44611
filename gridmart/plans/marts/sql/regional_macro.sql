SELECT m.* REPLACE (period[:4]::INTEGER AS year, quarter((period || '-01')::DATE)::INTEGER AS quarter,
                    c.country_name AS country_name),
       coalesce(c.region, 'Unknown') AS region
FROM stored_macro m LEFT JOIN stored_countries c ON c.country_code = m.country_code
