-- uses: retail_star
SELECT year, quarter_label, sector_name, ${rounded_mean: price_cents_kwh; 4} AS avg_price,
       ${rounded: max(price_cents_kwh); 4} AS max_price, ${rounded: min(price_cents_kwh); 4} AS min_price,
       ${rounded_mean: cpi_pct_yoy; 4} AS avg_cpi
FROM retail_star
WHERE sector_id <> 'ALL'
GROUP BY year, quarter_label, sector_name
