SELECT measure, count(value) AS n, count(period) - count(value) AS null_count, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM (SELECT column_name AS measure FROM (DESCRIBE stored_retail) WHERE column_type = 'DOUBLE')
LEFT JOIN (
    FROM stored_retail
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (period, time_id, sector_id, country_code, year))))
) USING (measure)
GROUP BY measure
