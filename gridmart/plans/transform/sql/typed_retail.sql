SELECT * EXCLUDE (period, price, sales, revenue),
       r.period AS period_raw,
       ${month: r.period} AS period,
       (${month: r.period} || '-01')::DATE AS day,
       ${number: price} AS price_cents_kwh,
       ${number: sales} AS retail_sales_mwh,
       ${number: revenue} AS revenue_million_usd
FROM retail_records r
