SELECT store_name, sum(sale_total_price)::DECIMAL(20, 2) AS total_revenue
FROM raw_sales
GROUP BY store_name
ORDER BY total_revenue DESC NULLS LAST, store_name NULLS FIRST
LIMIT 5
