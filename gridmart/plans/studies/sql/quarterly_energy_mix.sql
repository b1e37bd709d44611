-- uses: generation_by_category
SELECT country_code, year || 'Q' || quarter AS quarter,
       100 * sum(fossil_units) / nullif(sum(units), 0) AS fossil_pct,
       100 * sum(nuclear_units) / nullif(sum(units), 0) AS nuclear_pct,
       100 * sum(renewable_units) / nullif(sum(units), 0) AS renewable_pct,
       100 * sum(other_units) / nullif(sum(units), 0) AS other_pct
FROM generation_by_category
GROUP BY ALL
