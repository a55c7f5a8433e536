SELECT population, row_count, revenue::DECIMAL(20, 2) AS total_revenue
FROM (
    SELECT 'raw', count(*), sum(sale_total_price) FROM raw_sales
    UNION ALL SELECT 'fact', count(*), sum(total_price) FROM {{fact_sales}}
    UNION ALL SELECT 'fact_product', count(*), sum(total_price)
    FROM {{fact_sales}} JOIN {{dim_product}} USING (product_id)
    UNION ALL SELECT 'fact_customer', count(*), sum(total_price)
    FROM {{fact_sales}} JOIN {{dim_customer}} USING (customer_id)
    UNION ALL SELECT 'fact_date', count(*), sum(total_price)
    FROM {{fact_sales}} JOIN {{dim_date}} USING (date_id)
) totals (population, row_count, revenue)
