SELECT id, sale_date, sale_customer_id, sale_seller_id, sale_product_id, sale_quantity,
       sale_total_price, store_name
FROM (SELECT DISTINCT * EXCLUDE (feed_id, batch_no, received_at) FROM sales_feed)
