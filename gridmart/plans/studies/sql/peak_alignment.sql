SELECT country_code,
       first(period ORDER BY price_cents_kwh DESC, period) FILTER (price_cents_kwh IS NOT NULL) AS price_peak_period,
       max(price_cents_kwh) AS peak_price,
       first(period ORDER BY cpi_pct_yoy DESC, period) FILTER (cpi_pct_yoy IS NOT NULL) AS cpi_peak_period,
       max(cpi_pct_yoy) AS peak_cpi,
       price_peak_period = cpi_peak_period AS same_month
FROM stored_retail
WHERE sector_id = 'IND'
GROUP BY country_code
