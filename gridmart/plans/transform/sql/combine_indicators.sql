-- uses: calendar, yearly_gdp
WITH monthly AS (
    SELECT country, period,
           arg_min(value, record_id) FILTER (indicator = 'cpi') AS cpi_pct_yoy,
           arg_min(value, record_id) FILTER (indicator = 'industrial') AS industrial_prod_usd,
           arg_min(value, record_id) FILTER (indicator = 'unemployment') AS unemployment_rate,
           arg_min(value, record_id) FILTER (indicator = 'exchange_rate') AS exchange_rate_lcu_usd
    FROM typed_indicators
    WHERE form = 'month' AND country IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
)
SELECT country, period, year, quarter, month,
       cpi_pct_yoy, gdp_current_usd_mn, industrial_prod_usd, unemployment_rate, exchange_rate_lcu_usd
FROM monthly
JOIN calendar USING (period)
LEFT JOIN yearly_gdp USING (country, year)
WHERE cpi_pct_yoy IS NOT NULL
