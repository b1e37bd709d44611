-- uses: typed_retail
SELECT min(record_id) AS record_id, period, day AS period_date,
       year(day)::INTEGER AS year, quarter(day)::INTEGER AS quarter, month(day)::INTEGER AS month,
       stateid AS state_id, sectorid AS sector_id, sector_name, price_cents_kwh, retail_sales_mwh, revenue_million_usd
FROM typed_retail
WHERE period IS NOT NULL AND stateid IN (SELECT country_code FROM economies)
GROUP BY period, day, stateid, state_description, sectorid, sector_name,
         price_cents_kwh, retail_sales_mwh, revenue_million_usd, sales_units, price_units, revenue_units
