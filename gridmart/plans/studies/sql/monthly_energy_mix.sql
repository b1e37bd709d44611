SELECT *
FROM (
    SELECT country_code, period, sum(units) / 1e12 AS total_generation,
           100 * sum(units) FILTER (is_renewable) / nullif(sum(units), 0) AS renewable_share,
           100 * sum(units) FILTER (fuel_category = 'Fossil') / nullif(sum(units), 0) AS fossil_share
    FROM (SELECT *, ${units: coalesce(net_generation_mwh, 0)} AS units FROM stored_generation)
    GROUP BY country_code, period
)
LEFT JOIN (
    SELECT country_code, period, cpi_pct_yoy,
           CASE WHEN count(*) OVER w = 6 THEN stddev_samp(cpi_pct_yoy) OVER w END AS cpi_volatility
    FROM stored_retail
    WHERE sector_id = 'ALL' AND cpi_pct_yoy IS NOT NULL
    WINDOW w AS (PARTITION BY country_code ORDER BY period ROWS 5 PRECEDING)
) USING (country_code, period)
