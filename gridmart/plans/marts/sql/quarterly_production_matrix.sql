-- uses: regional_macro
PIVOT (
    SELECT country_code, 'y' || year || '_q' || quarter AS span, industrial_prod_usd / 1e9 AS billions
    FROM regional_macro
)
ON span IN (
    'y2022_q1', 'y2022_q2', 'y2022_q3', 'y2022_q4', 'y2023_q1', 'y2023_q2', 'y2023_q3', 'y2023_q4',
    'y2024_q1', 'y2024_q2', 'y2024_q3', 'y2024_q4'
)
USING avg(billions)
