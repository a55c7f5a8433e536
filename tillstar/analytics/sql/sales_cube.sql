SELECT grouping(year, product_category, customer_country, supplier_country)::INT AS rolled_up,
       year, product_category AS category, customer_country, supplier_country,
       sum(total_price)::DECIMAL(20, 2) AS total_revenue, sum(quantity)::BIGINT AS total_sold,
       count(*) AS total_orders, count(DISTINCT customer_id) AS customers
FROM {{keyed_sales}}
GROUP BY CUBE (year, product_category, customer_country, supplier_country)
HAVING count(*) > 0
