-- uses: sectors, retail_revenue_crosscheck, combine_indicators
SELECT row_number() OVER (ORDER BY record_id) AS fact_id, record_id, r.period, time_id, country_code, sector_id,
       price_cents_kwh, retail_sales_mwh, revenue_million_usd,
       cpi_pct_yoy, gdp_current_usd_mn, industrial_prod_usd, unemployment_rate, exchange_rate_lcu_usd
FROM retail_revenue_crosscheck r
JOIN sectors USING (sector_id)
JOIN economies ON country_code = state_id
LEFT JOIN calendar c ON c.period = r.period
LEFT JOIN combine_indicators i ON i.country = country_name AND i.period = r.period
