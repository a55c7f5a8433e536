SELECT store_city, store_country, sum(sale_total_price)::DECIMAL(20, 2) AS total_revenue
FROM raw_sales
GROUP BY store_city, store_country
