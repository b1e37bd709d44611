-- uses: home_price_and_production
SELECT country_code, point::INTEGER AS point, low + (high - low) * point / 99 AS price,
       intercept + slope * price AS fitted_production
FROM (
    SELECT country_code, min(x) AS low, max(x) AS high, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           unnest(range(100)) AS point
    FROM home_price_and_production
    GROUP BY country_code
    HAVING count(*) >= 5 AND low < high
)
