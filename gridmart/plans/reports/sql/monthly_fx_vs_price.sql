-- uses: retail_star
SELECT country_code, period, year, month, month_name, ${rounded: exchange_rate_lcu_usd; 4} AS avg_exchange_rate,
       ${rounded: price_cents_kwh; 4} AS avg_price_cents_kwh, ${rounded: gdp_current_usd_mn; 2} AS avg_gdp_usd_mn
FROM retail_star
WHERE sector_id = 'ALL'
