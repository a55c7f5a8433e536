SELECT year(full_date)::INT AS year, month(full_date)::INT AS month,
       sum(total_price)::DECIMAL(20, 2) AS total_revenue, count(*) AS total_orders,
       round(round(sum(total_price) * 1000000 / count(total_price))::BIGINT * 0.000001, 2)
           ::DECIMAL(11, 2) AS avg_order_value,
       bool_or(from_feed) AS refreshed
FROM (
    SELECT full_date, total_price, false AS from_feed FROM stored_fact
    UNION ALL SELECT full_date, total_price, true FROM {{keyed_feed}}
)
GROUP BY 1, 2
