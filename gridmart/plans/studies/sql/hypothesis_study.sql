-- uses: price_production_high_income, price_production_all, price_production_best_lag
-- uses: price_cpi_comovement, mix_shift_test, anomaly_window_test
SELECT hypothesis, analysis, verdict, count(*) AS economy_count, bool_or(country_code = 'US') AS has_home
FROM (
    SELECT 'H1' AS hypothesis, 'price_production_high_income' AS analysis, verdict, country_code
    FROM price_production_high_income
    UNION ALL SELECT 'H1', 'price_production_all', verdict, country_code FROM price_production_all
    UNION ALL SELECT 'H1', 'price_production_best_lag', verdict, country_code FROM price_production_best_lag
    UNION ALL SELECT 'H2', 'price_cpi_comovement', verdict, country_code FROM price_cpi_comovement
    UNION ALL SELECT 'H3', 'mix_shift_test', verdict, country_code FROM mix_shift_test
    UNION ALL SELECT 'H4', 'anomaly_window_test', verdict, country_code FROM anomaly_window_test
)
GROUP BY ALL
