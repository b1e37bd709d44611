-- uses: simultaneous_anomalies
SELECT country_code, count(*) FILTER (inside)::INTEGER AS window_months, avg(max_abs_z) FILTER (inside) AS avg_max_z,
       min(anomaly_count) FILTER (inside) AS min_anomalies,
       CASE WHEN round(avg_max_z, 11) > 2 AND min_anomalies >= 2 THEN 'supported'
            WHEN round(avg_max_z, 11) > 1.5 THEN 'partial' ELSE 'not supported' END AS verdict
FROM (SELECT *, period BETWEEN '2022-06' AND '2022-08' AS inside FROM simultaneous_anomalies)
GROUP BY country_code
