-- uses: calendar, typed_retail, inflation_months
SELECT r.period, c.time_id, sectorid AS sector_id, stateid AS country_code, year(day)::INTEGER AS year,
       price_cents_kwh, retail_sales_mwh, revenue_million_usd, m.* EXCLUDE (country_code, period)
FROM typed_retail r
LEFT JOIN calendar c ON c.period = r.period
LEFT JOIN inflation_months m ON m.country_code = stateid AND m.period = r.period
WHERE r.period IS NOT NULL AND len(sectorid) BETWEEN 1 AND 5 AND stateid IN (SELECT country_code FROM economies)
QUALIFY row_number() OVER (PARTITION BY r.period, sectorid, stateid ORDER BY record_id) = 1
