-- uses: generation_by_category
SELECT country_code, year, sum(fossil_units) / 1e12 AS fossil, sum(nuclear_units) / 1e12 AS nuclear,
       sum(renewable_units) / 1e12 AS renewable, sum(other_units) / 1e12 AS other,
       if(sum(units) > 0, 100 * sum(renewable_units) / sum(units), 0) AS renewable_pct
FROM generation_by_category
GROUP BY ALL
