SELECT feed_id, id, sale_date, sale_customer_id, sale_product_id, sale_quantity, sale_total_price,
       if(id IS NULL, 1, count(*) OVER (PARTITION BY id)) AS deliveries
FROM sales_feed
QUALIFY id IS NULL
     OR row_number() OVER (PARTITION BY id ORDER BY received_at DESC, feed_id DESC) = 1
