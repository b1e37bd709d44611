-- uses: monthly_energy_mix
SELECT country_code, period[:4]::INTEGER AS year,
       ${rounded: avg(renewable_share); 2} AS renewable_share, ${rounded: avg(fossil_share); 2} AS fossil_share
FROM monthly_energy_mix
GROUP BY 1, 2
