-- uses: regional_macro
SELECT region, year, count(DISTINCT country_code) AS economy_count, avg(cpi_pct_yoy) AS avg_cpi
FROM regional_macro
GROUP BY ALL
