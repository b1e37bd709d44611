-- uses: calendar, typed_retail, typed_indicators
WITH figures AS (
    SELECT indicator, country_code, period, value
    FROM typed_indicators JOIN economies ON country = country_name
    WHERE period BETWEEN '2022-01' AND '2024-12'
    QUALIFY row_number() OVER (PARTITION BY indicator, country_code, period ORDER BY extracted_at DESC, record_id) = 1
),
months AS (
    SELECT country_code, period,
           max(value) FILTER (indicator = 'cpi') AS cpi_pct_yoy,
           last_value(max(value) FILTER (indicator = 'gdp') IGNORE NULLS)
               OVER (PARTITION BY country_code ORDER BY period) AS gdp_current_usd_mn,
           max(value) FILTER (indicator = 'industrial') AS industrial_prod_usd,
           max(value) FILTER (indicator = 'unemployment') AS unemployment_rate,
           max(value) FILTER (indicator = 'exchange_rate') AS exchange_rate_lcu_usd
    FROM figures
    GROUP BY country_code, period
    HAVING bool_or(indicator = 'cpi')
)
SELECT r.period, c.time_id, sectorid AS sector_id, stateid AS country_code, year(day)::INTEGER AS year,
       price_cents_kwh, retail_sales_mwh, revenue_million_usd, m.* EXCLUDE (country_code, period)
FROM typed_retail r
LEFT JOIN calendar c ON c.period = r.period
LEFT JOIN months m ON m.country_code = stateid AND m.period = r.period
WHERE r.period IS NOT NULL AND len(sectorid) BETWEEN 1 AND 5 AND stateid IN (SELECT country_code FROM economies)
QUALIFY row_number() OVER (PARTITION BY r.period, sectorid, stateid ORDER BY extracted_at DESC, record_id) = 1
