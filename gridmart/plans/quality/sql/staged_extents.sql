-- uses: typed_retail, typed_generation, typed_indicators
SELECT dataset, measure, count(*) AS n, min(value) AS min_value, max(value) AS max_value,
       min(period) AS first_period, max(period) AS last_period
FROM (
    SELECT 'generation' AS dataset, 'generation' AS measure, period, net_generation_mwh AS value FROM typed_generation
    UNION ALL SELECT 'retail', 'sales', period, retail_sales_mwh FROM typed_retail
    UNION ALL SELECT 'retail', 'price', period, price_cents_kwh FROM typed_retail
    UNION ALL SELECT 'retail', 'revenue', period, revenue_million_usd FROM typed_retail
    UNION ALL SELECT indicator, 'value', period, value FROM typed_indicators
)
WHERE value IS NOT NULL
GROUP BY ALL
