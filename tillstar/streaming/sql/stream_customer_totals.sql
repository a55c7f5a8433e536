SELECT customer_id, count(*) AS total_orders, sum(total_price)::DECIMAL(20, 2) AS total_spent,
       round(round(sum(total_price) * 1000000 / count(total_price))::BIGINT * 0.000001, 2)
           ::DECIMAL(11, 2) AS avg_check,
       min(sale_date) AS first_sale, max(sale_date) AS last_sale,
       last(customer_country ORDER BY sale_date, feed_id) AS country
FROM {{keyed_feed}}
GROUP BY customer_id
