-- uses: monthly_fx_vs_price
SELECT country_code, year || 'Q' || (month + 2) // 3 AS quarter,
       avg(avg_exchange_rate) AS avg_exchange_rate, avg(avg_price_cents_kwh) AS avg_price_cents_kwh
FROM monthly_fx_vs_price
GROUP BY ALL
