-- uses: sectors
SELECT sector_name, count(exchange_rate_lcu_usd) AS non_null_exchange, count(*) AS total_records,
       ${rounded_mean: exchange_rate_lcu_usd; 4} AS avg_exchange
FROM stored_retail JOIN sectors USING (sector_id)
GROUP BY sector_name
HAVING non_null_exchange > 0
