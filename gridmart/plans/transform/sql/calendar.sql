SELECT row_number() OVER (ORDER BY day) AS time_id, strftime(day, '%Y-%m') AS period, day::DATE AS period_date,
       year(day)::INTEGER AS year, quarter(day)::INTEGER AS quarter, month(day)::INTEGER AS month,
       monthname(day) AS month_name, 'Q' || quarter(day) AS quarter_label
FROM generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS months(day)
