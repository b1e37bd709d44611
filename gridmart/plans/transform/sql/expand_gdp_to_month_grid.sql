-- uses: calendar, yearly_gdp
SELECT c.country, replace(m.period, '-', 'M') AS period_raw,
       (SELECT gdp_current_usd_mn FROM yearly_gdp g
        WHERE g.country = c.country AND g.year = m.year) AS gdp_current_usd_mn
FROM (SELECT DISTINCT country FROM yearly_gdp) c, calendar m
