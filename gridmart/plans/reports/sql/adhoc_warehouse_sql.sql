-- uses: retail_star
SELECT coalesce(region, 'Unknown') AS region, year, quarter, sector_name, count(*) AS fact_rows,
       avg(price_cents_kwh) AS avg_price_cents_kwh, sum(revenue_million_usd) AS total_revenue_usd_mn
FROM retail_star LEFT JOIN stored_countries USING (country_code)
WHERE sector_id <> 'ALL'
GROUP BY ALL
