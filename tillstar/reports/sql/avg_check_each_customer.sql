SELECT customer_id,
       count(*) AS total_orders,
       round(round(sum(total_price) * 1000000 / count(total_price))::BIGINT * 0.000001, 2)
           ::DECIMAL(11, 2) AS avg_check
FROM {{fact_sales}}
GROUP BY customer_id
