SELECT m.country_code, period, h.price_cents_kwh AS x, m.cpi_pct_yoy AS y
FROM stored_macro m JOIN stored_retail h USING (period)
WHERE h.country_code = 'US' AND h.sector_id = 'ALL' AND x IS NOT NULL AND y IS NOT NULL
