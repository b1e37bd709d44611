-- uses: calendar, sectors
SELECT period, period[:4]::INTEGER AS year, quarter, sector_id, sector_name,
       avg(price_cents_kwh) AS avg_price_cents_kwh, sum(retail_sales_mwh) AS total_sales_mwh,
       sum(revenue_million_usd) AS total_revenue_usd_mn, avg(cpi_pct_yoy) AS avg_cpi_pct_yoy,
       avg(gdp_current_usd_mn) AS avg_gdp_usd_mn, avg(unemployment_rate) AS avg_unemployment_rate
FROM stored_retail LEFT JOIN calendar USING (period) LEFT JOIN sectors USING (sector_id)
GROUP BY ALL
