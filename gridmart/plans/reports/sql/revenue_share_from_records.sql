-- uses: sectors, build_fact_retail
SELECT * EXCLUDE (units, whole), ${quotient: 100 * units; whole; 2} AS revenue_share_pct
FROM (
    SELECT year, sector_name,
           ${rounded_sum: revenue_million_usd; 2} AS total_revenue_musd,
           ${rounded_mean: revenue_million_usd; 2} AS avg_monthly_revenue,
           sum(${units: revenue_million_usd}) AS units,
           sum(units) OVER (PARTITION BY year) AS whole
    FROM build_fact_retail JOIN sectors USING (sector_id)
    WHERE sector_id <> 'ALL' AND time_id IS NOT NULL
    GROUP BY year, sector_name
)
