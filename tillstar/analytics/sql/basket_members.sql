SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, seller_id, full_date) AS basket, product_id
FROM {{fact_sales}}
