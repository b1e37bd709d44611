-- uses: typed_indicators
WITH figures AS (
    SELECT indicator, country_code, period, value
    FROM typed_indicators JOIN economies ON country = country_name
    WHERE period BETWEEN '2022-01' AND '2024-12'
    QUALIFY row_number() OVER (PARTITION BY indicator, country_code, period ORDER BY extracted_at DESC, record_id) = 1
)
SELECT period, country_code,
       max(value) FILTER (indicator = 'cpi') AS cpi_pct_yoy,
       last_value(max(value) FILTER (indicator = 'gdp') IGNORE NULLS)
           OVER (PARTITION BY country_code ORDER BY period) AS gdp_current_usd_mn,
       max(value) FILTER (indicator = 'industrial') AS industrial_prod_usd,
       max(value) FILTER (indicator = 'unemployment') AS unemployment_rate,
       max(value) FILTER (indicator = 'exchange_rate') AS exchange_rate_lcu_usd
FROM figures
GROUP BY country_code, period
QUALIFY bool_or(indicator = 'cpi')
