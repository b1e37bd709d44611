-- uses: regional_macro
PIVOT (
    SELECT region, country_code, span, avg(industrial_prod_usd) AS production
    FROM (SELECT *, unnest(['all_periods', 'y' || year, 'y' || year || '_q' || quarter]) AS span FROM regional_macro)
    GROUP BY span, ROLLUP (region, country_code)
)
ON span IN (
    'all_periods', 'y2022', 'y2023', 'y2024',
    'y2022_q1', 'y2022_q2', 'y2022_q3', 'y2022_q4', 'y2023_q1', 'y2023_q2', 'y2023_q3', 'y2023_q4',
    'y2024_q1', 'y2024_q2', 'y2024_q3', 'y2024_q4'
)
USING max(production)
