-- uses: calendar, first_indicator_figures
SELECT g.indicator, g.country_code, g.period, o.value, o.period AS source_period
FROM (SELECT DISTINCT f.indicator, f.country_code, c.period FROM first_indicator_figures f, calendar c) g
ASOF LEFT JOIN (SELECT * FROM first_indicator_figures WHERE value IS NOT NULL) o
    ON g.indicator = o.indicator AND g.country_code = o.country_code AND g.period >= o.period
