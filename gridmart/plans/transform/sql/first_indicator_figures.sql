-- uses: typed_indicators
SELECT indicator, country_code, period, value
FROM typed_indicators JOIN economies ON country = country_name
WHERE period BETWEEN '2022-01' AND '2024-12'
QUALIFY row_number() OVER (PARTITION BY indicator, country_code, period ORDER BY record_id) = 1
