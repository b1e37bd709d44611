-- uses: retail_star
WITH yearly AS (
    SELECT country_code, sector_name, year, sum(${units: price_cents_kwh}) AS units, count(price_cents_kwh) AS n,
           ${rounded_mean: price_cents_kwh; 4} AS price
    FROM retail_star
    WHERE sector_id <> 'ALL'
    GROUP BY country_code, sector_name, year
)
SELECT a.country_code, a.sector_name, a.year, a.price AS avg_price_current, b.price AS avg_price_prev_year,
       ${quotient: 100 * (a.units * b.n - b.units * a.n); b.units * a.n; 2} AS yoy_change_pct
FROM yearly a
LEFT JOIN yearly b ON (b.country_code, b.sector_name, b.year + 1) = (a.country_code, a.sector_name, a.year)
WHERE a.year > 2022
