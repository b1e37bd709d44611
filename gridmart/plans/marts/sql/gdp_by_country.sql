-- uses: regional_macro
SELECT region, country_code, year, avg(gdp_current_usd_mn) AS avg_gdp,
       sum(avg(gdp_current_usd_mn)) OVER (PARTITION BY country_code) AS stacked_gdp
FROM regional_macro
GROUP BY region, country_code, year
