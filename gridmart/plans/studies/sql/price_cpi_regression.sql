-- uses: price_cpi_residuals
WITH RECURSIVE fits AS (
    SELECT country_code, n, intercept, slope, r_squared, sum(residual * residual) AS sse,
           sqrt(sse / (n - 2) / regr_sxx(y, x)) AS slope_se, slope_se * sqrt(avg(x * x)) AS intercept_se,
           intercept / intercept_se AS intercept_t, slope / slope_se AS slope_t,
           intercept_t / sqrt(intercept_t * intercept_t + n - 2) AS intercept_r, sqrt(r_squared) AS slope_r
    FROM price_cpi_residuals
    WHERE n >= 5
    GROUP BY country_code, n, intercept, slope, r_squared
),
-- Bisect for the correlation whose p-value is 0.05.
search AS (
    SELECT DISTINCT n, 0.5::DOUBLE AS r, 0.25::DOUBLE AS step FROM fits
    UNION ALL
    SELECT n, r + if(${p_value: r; n - 2} > 0.05, step, -step), step / 2 FROM search WHERE step > 1e-16
),
critical AS (SELECT n, arg_min(r * sqrt((n - 2) / (1 - r * r)), step) AS t FROM search GROUP BY n)
SELECT country_code, n,
       intercept, intercept_se, intercept_t, ${p_value: intercept_r; n - 2} AS intercept_p,
       intercept - t * intercept_se AS intercept_low, intercept + t * intercept_se AS intercept_high,
       slope, slope_se, slope_t, ${p_value: slope_r; n - 2} AS slope_p,
       slope - t * slope_se AS slope_low, slope + t * slope_se AS slope_high,
       r_squared, 1 - (1 - r_squared) * (n - 1) / (n - 2) AS adj_r_squared, slope_t * slope_t AS f_stat,
       -n / 2 * (ln(2 * pi() * sse / n) + 1) AS log_likelihood,
       4 - 2 * log_likelihood AS aic, 2 * ln(n) - 2 * log_likelihood AS bic
FROM fits JOIN critical USING (n)
