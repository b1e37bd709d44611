-- uses: indicator_scores
SELECT country_code, period,
       max(z) FILTER (measure = 'price_cents_kwh') AS z_price,
       max(z) FILTER (measure = 'cpi_pct_yoy') AS z_cpi,
       max(z) FILTER (measure = 'industrial_prod_usd') AS z_production,
       max(z) FILTER (measure = 'unemployment_rate') AS z_unemployment,
       max(abs(z)) AS max_abs_z,
       count(*) FILTER (round(abs(z), 11) > 2)::INTEGER AS anomaly_count,
       anomaly_count >= 2 AS is_simultaneous
FROM indicator_scores
GROUP BY country_code, period
