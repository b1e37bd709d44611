-- uses: dated_retail
SELECT year, quarter, period, sector_id, count(*) AS row_count,
       avg(price_cents_kwh) AS avg_price, sum(retail_sales_mwh) AS total_sales
FROM (FROM dated_retail UNION ALL SELECT * REPLACE (NULL AS sector_id) FROM dated_retail WHERE sector_id <> 'ALL')
GROUP BY sector_id, ROLLUP (year, quarter, period)
