-- uses: dated_generation
SELECT fuel_category, fuel_name, year, period, count(*) AS row_count, sum(net_generation_mwh) AS total_generation
FROM (
    SELECT * REPLACE (coalesce(fuel_category, 'Other') AS fuel_category, coalesce(fuel_name, 'Other') AS fuel_name)
    FROM dated_generation
)
GROUP BY ROLLUP (fuel_category, fuel_name), ROLLUP (year, period)
HAVING count(*) > 0
