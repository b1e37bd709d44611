-- uses: dated_retail, regional_macro
SELECT country_code, year || '-Q' || quarter AS quarter_label, avg(price_cents_kwh) AS avg_price,
       row_number() OVER (
           PARTITION BY country_code ORDER BY ${rounded_mean: price_cents_kwh; 8} DESC, year, quarter
       ) <= 2 AS is_peak
FROM dated_retail SEMI JOIN regional_macro USING (year, quarter)
WHERE sector_id = 'IND' AND price_cents_kwh IS NOT NULL
GROUP BY country_code, year, quarter
