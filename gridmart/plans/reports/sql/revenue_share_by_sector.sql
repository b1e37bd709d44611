-- uses: retail_star
SELECT * EXCLUDE (units, whole), ${quotient: 100 * units; whole; 2} AS revenue_share_pct
FROM (
    SELECT country_code, year, sector_name,
           ${rounded_sum: revenue_million_usd; 2} AS total_revenue_musd,
           ${rounded_mean: revenue_million_usd; 2} AS avg_monthly_revenue,
           sum(${units: revenue_million_usd}) AS units,
           sum(units) OVER (PARTITION BY country_code, year) AS whole
    FROM retail_star
    WHERE sector_id <> 'ALL'
    GROUP BY country_code, year, sector_name
)
