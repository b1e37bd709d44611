-- uses: home_price_and_inflation
SELECT country_code, period, lag(period, 11) OVER (PARTITION BY country_code ORDER BY period) AS window_start,
       CASE WHEN count(*) OVER w = 12 AND min(x) OVER w < max(x) OVER w AND min(y) OVER w < max(y) OVER w
            THEN corr(x, y) OVER w END AS r
FROM home_price_and_inflation
WINDOW w AS (PARTITION BY country_code ORDER BY period ROWS 11 PRECEDING)
