-- uses: typed_retail
SELECT min(record_id) AS record_id, period, stateid AS state_id, sectorid AS sector_id,
       price_cents_kwh, retail_sales_mwh, revenue_million_usd,
       retail_sales_mwh * price_cents_kwh / 100 AS revenue_estimate
FROM typed_retail
WHERE stateid IN (SELECT country_code FROM economies) AND (price_cents_kwh IS NOT NULL OR retail_sales_mwh IS NOT NULL)
GROUP BY period_raw, period, stateid, sectorid, sector_name, price_cents_kwh, retail_sales_mwh, revenue_million_usd
