-- uses: indicator_scores
PIVOT (
    SELECT country_code, measure, 'm' || replace(period, '-', '_') AS label, z
    FROM indicator_scores
    WHERE z IS NOT NULL
)
ON label IN (
    'm2022_01', 'm2022_02', 'm2022_03', 'm2022_04', 'm2022_05', 'm2022_06',
    'm2022_07', 'm2022_08', 'm2022_09', 'm2022_10', 'm2022_11', 'm2022_12',
    'm2023_01', 'm2023_02', 'm2023_03', 'm2023_04', 'm2023_05', 'm2023_06',
    'm2023_07', 'm2023_08', 'm2023_09', 'm2023_10', 'm2023_11', 'm2023_12',
    'm2024_01', 'm2024_02', 'm2024_03', 'm2024_04', 'm2024_05', 'm2024_06',
    'm2024_07', 'm2024_08', 'm2024_09', 'm2024_10', 'm2024_11', 'm2024_12'
)
USING max(z)
