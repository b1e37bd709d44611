-- uses: regional_macro
SELECT country_code, country_name, year, avg(cpi_pct_yoy) AS avg_cpi
FROM regional_macro
GROUP BY ALL
