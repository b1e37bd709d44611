-- uses: first_indicator_figures
SELECT country_code, period,
       max(value) FILTER (indicator = 'cpi') AS cpi_pct_yoy,
       last_value(max(value) FILTER (indicator = 'gdp') IGNORE NULLS)
           OVER (PARTITION BY country_code ORDER BY period) AS gdp_current_usd_mn,
       max(value) FILTER (indicator = 'industrial') AS industrial_prod_usd,
       max(value) FILTER (indicator = 'unemployment') AS unemployment_rate,
       max(value) FILTER (indicator = 'exchange_rate') AS exchange_rate_lcu_usd
FROM first_indicator_figures
GROUP BY country_code, period
HAVING bool_or(indicator = 'cpi')
