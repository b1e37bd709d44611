SELECT dataset, kept_columns, category_column, measure_column, category, count(*) AS row_count,
       coalesce(fsum(${number: cell}), 0) AS measure_sum, favg(${number: cell}) AS measure_mean
FROM (
    SELECT 'generation', 'period,location_id,sector_id,fuel_type_id,net_generation_mwh',
           'fuel_type_id', 'net_generation_mwh', fueltypeid, generation
    FROM generation_records
    UNION ALL
    SELECT 'retail', 'period,state_id,sector_id,retail_sales_mwh,price_cents_kwh,revenue_million_usd',
           'sector_id', 'retail_sales_mwh', sectorid, sales
    FROM retail_records
    UNION ALL
    SELECT indicator, 'period_raw,country,value', 'country', 'value', country, value FROM indicator_records
) AS cells(dataset, kept_columns, category_column, measure_column, category, cell)
WHERE category IS NOT NULL
GROUP BY ALL
