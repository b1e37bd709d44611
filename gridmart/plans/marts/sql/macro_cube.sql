-- uses: regional_macro
SELECT year, quarter, period, region, country_code, count(*) AS row_count,
       avg(industrial_prod_usd) AS avg_industrial_prod, avg(cpi_pct_yoy) AS avg_cpi, avg(gdp_current_usd_mn) AS avg_gdp,
       avg(unemployment_rate) AS avg_unemployment, avg(exchange_rate_lcu_usd) AS avg_exchange_rate
FROM regional_macro
GROUP BY ROLLUP (year, quarter, period), ROLLUP (region, country_code)
HAVING count(*) > 0
