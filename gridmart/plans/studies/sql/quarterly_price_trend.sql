-- uses: quarterly_production_vs_sales
SELECT country_code, year, quarter_label, x AS avg_industrial_prod, y AS avg_price_cents_kwh,
       CASE WHEN min(x) OVER w < max(x) OVER w
            THEN regr_intercept(y, x) OVER w + regr_slope(y, x) OVER w * x END AS fitted_price
FROM (SELECT *, avg_industrial_prod AS x, avg_price_cents_kwh AS y FROM quarterly_production_vs_sales)
WHERE x + y IS NOT NULL
WINDOW w AS (PARTITION BY country_code)
