-- Take each economy's means out of its rows, then solve the normal equations by Cramer's rule.
WITH shifted AS (
    SELECT sector_id, country_code,
           cpi_pct_yoy - min(cpi_pct_yoy) OVER w AS a, unemployment_rate - min(unemployment_rate) OVER w AS b,
           ln(exchange_rate_lcu_usd / min(exchange_rate_lcu_usd) OVER w) AS c,
           price_cents_kwh - min(price_cents_kwh) OVER w AS y
    FROM stored_retail
    WHERE price_cents_kwh + cpi_pct_yoy + unemployment_rate IS NOT NULL AND exchange_rate_lcu_usd > 0
    WINDOW w AS (PARTITION BY sector_id, country_code)
),
centred AS (
    SELECT sector_id, country_code,
           a - avg(a) OVER w AS a, b - avg(b) OVER w AS b, c - avg(c) OVER w AS c, y - avg(y) OVER w AS y
    FROM shifted
    WINDOW w AS (PARTITION BY sector_id, country_code)
),
sums AS (
    SELECT sector_id, count(*) AS n, count(DISTINCT country_code) AS economy_count,
           sum(a * a) AS aa, sum(a * b) AS ab, sum(a * c) AS ac, sum(b * b) AS bb, sum(b * c) AS bc, sum(c * c) AS cc,
           sum(a * y) AS ya, sum(b * y) AS yb, sum(c * y) AS yc, sum(y * y) AS yy,
           aa * (bb * cc - bc * bc) - ab * (ab * cc - bc * ac) + ac * (ab * bc - bb * ac) AS volume,
           CASE WHEN volume > 1e-12 * aa * bb * cc THEN volume END AS determinant
    FROM centred
    GROUP BY sector_id
)
SELECT sector_id, n, economy_count,
       (ya * (bb * cc - bc * bc) - ab * (yb * cc - bc * yc) + ac * (yb * bc - bb * yc)) / determinant AS cpi_coef,
       (aa * (yb * cc - bc * yc) - ya * (ab * cc - bc * ac) + ac * (ab * yc - yb * ac))
           / determinant AS unemployment_coef,
       (aa * (bb * yc - yb * bc) - ab * (ab * yc - yb * ac) + ya * (ab * bc - bb * ac)) / determinant AS log_fx_coef,
       (cpi_coef * ya + unemployment_coef * yb + log_fx_coef * yc) / nullif(yy, 0) AS within_r_squared
FROM sums
