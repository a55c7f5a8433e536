SELECT customer_id, product_id, seller_id, quantity, total_price, full_date, date_id
FROM {{keyed_sales}}
