-- uses: retail_star
SELECT country_code, year, quarter_label,
       ${rounded_mean: industrial_prod_usd; 2} AS avg_industrial_prod,
       ${rounded_sum: retail_sales_mwh; 2} AS total_retail_mwh,
       ${rounded_mean: price_cents_kwh; 4} AS avg_price_cents_kwh,
       ${rounded_mean: unemployment_rate; 4} AS avg_unemployment
FROM retail_star
WHERE sector_id = 'IND'
GROUP BY country_code, year, quarter_label
