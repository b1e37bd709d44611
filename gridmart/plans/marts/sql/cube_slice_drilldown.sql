-- uses: dated_retail
SELECT sector_id, region, country_code, quarter, avg(price_cents_kwh) AS avg_price, sum(retail_sales_mwh) AS total_sales
FROM (
    SELECT f.*, coalesce(region, 'Unknown') AS region
    FROM dated_retail f LEFT JOIN stored_countries USING (country_code)
    WHERE year = 2022 AND sector_id IN ('RES', 'COM', 'IND')
)
GROUP BY sector_id, ROLLUP (region, country_code), ROLLUP (quarter)
