-- uses: typed_indicators
SELECT indicator, country, period,
       year(day)::INTEGER AS year, quarter(day)::INTEGER AS quarter, month(day)::INTEGER AS month,
       arg_min(value, record_id) AS value
FROM (
    SELECT * REPLACE (if(form = 'month', period, label) AS period, if(form = 'month', day, NULL) AS day)
    FROM typed_indicators
    WHERE value IS NOT NULL AND year(day) BETWEEN 2022 AND 2024 AND (form = 'month' OR len(label) = 4)
)
GROUP BY indicator, country, period, day
