-- uses: quarterly_production_vs_sales
SELECT country_code, count(x) AS n, ${pearson: x; y} AS r, if(r IS NULL, NULL, regr_slope(y, x)) AS slope,
       CASE WHEN round(r, 12) > 0.5 THEN 'supported' WHEN round(r, 12) < -0.5 THEN 'reversed' ELSE 'weak' END AS verdict
FROM (
    SELECT country_code, if(avg_price_cents_kwh IS NULL, NULL, avg_industrial_prod) AS x,
           if(avg_industrial_prod IS NULL, NULL, avg_price_cents_kwh) AS y
    FROM quarterly_production_vs_sales
)
GROUP BY country_code
