SELECT store_name,
       count(*) AS total_orders,
       round(round(sum(sale_total_price) * 1000000 / count(sale_total_price))::BIGINT * 0.000001, 2)
           ::DECIMAL(11, 2) AS avg_check
FROM raw_sales
GROUP BY store_name
