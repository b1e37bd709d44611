-- uses: calendar, inflation_months
SELECT period, year, quarter, month, country_code, country_name,
       cpi_pct_yoy, industrial_prod_usd, exchange_rate_lcu_usd, unemployment_rate,
       (SELECT arg_max(g.value, g.period) FROM first_indicator_figures g
        WHERE g.indicator = 'gdp' AND g.value IS NOT NULL AND g.country_code = m.country_code AND g.period <= m.period
       ) AS gdp_current_usd_mn
FROM inflation_months m
JOIN calendar USING (period)
JOIN economies USING (country_code)
