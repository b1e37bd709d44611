-- uses: build_fact_macro
SELECT period, country_code, country_name,
       cpi_pct_yoy, gdp_current_usd_mn, industrial_prod_usd, unemployment_rate, exchange_rate_lcu_usd
FROM (FROM build_fact_macro UNION ALL FROM stored_macro ANTI JOIN build_fact_macro USING (period))
