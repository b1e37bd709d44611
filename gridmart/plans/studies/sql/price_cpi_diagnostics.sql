-- uses: price_cpi_residuals
WITH shapes AS (
    SELECT country_code, n, sum(step * step) / sum(pow(residual, 2)) AS durbin_watson,
           avg(pow(residual, 3)) / pow(var_pop(residual), 1.5) AS skew,
           avg(pow(residual, 4)) / pow(var_pop(residual), 2) AS kurtosis,
           (n + sum(x * x)) / 2 AS middle, sqrt(pow((n - sum(x * x)) / 2, 2) + pow(sum(x), 2)) AS radius,
           n * n * var_pop(x) AS determinant
    FROM (SELECT *, residual - lag(residual) OVER (PARTITION BY country_code ORDER BY period) AS step
          FROM price_cpi_residuals)
    WHERE n >= 8
    GROUP BY country_code, n
),
scores AS (
    SELECT *, n::DOUBLE AS m,
           sqrt(6 * (m * m + 27 * m - 70) * (m + 1) * (m + 3) / (m - 2) / (m + 5) / (m + 7) / (m + 9) - 2) - 1 AS w2,
           asinh(skew * sqrt((m + 1) * (m + 3) * (w2 - 1) / 12 / (m - 2))) / sqrt(ln(sqrt(w2))) AS skew_z,
           6 * (m * m - 5 * m + 2) / (m + 7) / (m + 9) * sqrt(6 * (m + 3) * (m + 5) / m / (m - 2) / (m - 3)) AS b,
           6 + 8 / b * (2 / b + sqrt(1 + 4 / b / b)) AS a,
           (kurtosis * (m + 1) - 3 * (m - 1)) / sqrt(24 * m * (m - 2) * (m - 3) / (m + 3) / (m + 5)) AS k,
           (1 - 2 / 9 / a - cbrt((1 - 2 / a) / (1 + k * sqrt(2 / (a - 4))))) * sqrt(4.5 * a) AS kurtosis_z
    FROM shapes
)
SELECT country_code, n, durbin_watson, skew, kurtosis,
       n / 6 * (skew * skew + pow(kurtosis - 3, 2) / 4) AS jarque_bera, exp(-jarque_bera / 2) AS jarque_bera_p,
       skew_z * skew_z + kurtosis_z * kurtosis_z AS omnibus, exp(-omnibus / 2) AS omnibus_p,
       (middle + radius) / sqrt(determinant) AS condition_number
FROM scores
