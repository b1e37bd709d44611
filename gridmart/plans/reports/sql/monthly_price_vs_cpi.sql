-- uses: retail_star
SELECT period, year, month, quarter_label, sector_name,
       ${rounded_mean: price_cents_kwh; 4} AS avg_price_cents_kwh, ${rounded_mean: cpi_pct_yoy; 4} AS avg_cpi_pct_yoy
FROM retail_star
WHERE sector_id = 'IND'
GROUP BY period, year, month, quarter_label, sector_name
