-- uses: revenue_share_by_sector
WITH shares AS (
    SELECT country_code, year,
           max(revenue_share_pct) FILTER (sector_name = 'Residential') AS residential_share,
           max(revenue_share_pct) FILTER (sector_name = 'Commercial') AS commercial_share,
           max(revenue_share_pct) FILTER (sector_name = 'Industrial') AS industrial_share
    FROM revenue_share_by_sector
    GROUP BY ALL
)
SELECT a.*, a.industrial_share > 30 AS industry_strong,
       round(a.residential_share - b.residential_share, 2) AS residential_change,
       abs(residential_change) > 1 AS structural_shift
FROM shares a LEFT JOIN shares b ON b.country_code = a.country_code AND a.year = 2024 AND b.year = 2023
