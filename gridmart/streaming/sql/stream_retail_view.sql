-- uses: typed_retail
SELECT period, sectorid AS sector_id, count(*) AS economy_count, avg(price_cents_kwh) AS avg_price_cents_kwh,
       sum(retail_sales_mwh) AS total_sales_mwh, sum(revenue_million_usd) AS total_revenue_usd_mn
FROM (
    SELECT * FROM typed_retail
    WHERE period IS NOT NULL AND len(sectorid) BETWEEN 1 AND 5 AND stateid IN (SELECT country_code FROM economies)
    QUALIFY row_number() OVER (PARTITION BY period, sectorid, stateid ORDER BY extracted_at DESC, record_id) = 1
)
GROUP BY ALL
