SELECT country_code, measure, period, lag(period) OVER w AS previous_period, value,
       (value / nullif(lag(value) OVER w, 0) - 1) * 100 AS change_pct
FROM stored_macro
UNPIVOT (value FOR measure IN (
    cpi_pct_yoy, industrial_prod_usd, exchange_rate_lcu_usd, unemployment_rate, gdp_current_usd_mn
))
WINDOW w AS (PARTITION BY country_code, measure ORDER BY period)
