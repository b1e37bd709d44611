-- uses: build_fact_macro
SELECT m.*, m.gdp_current_usd_mn IS DISTINCT FROM f.gdp_current_usd_mn AS gdp_differs
FROM inflation_months m JOIN build_fact_macro f ON f.country_code = m.country_code AND f.period = m.period
