-- uses: typed_indicators
SELECT country, year(day)::INTEGER AS year, arg_max(value, record_id) AS gdp_current_usd_mn
FROM typed_indicators
WHERE indicator = 'gdp' AND form = 'year' AND year(day) BETWEEN 2022 AND 2024
  AND country IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
