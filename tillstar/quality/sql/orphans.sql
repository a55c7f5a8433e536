SELECT dimension, key_id, count(*) AS fact_rows, sum(total_price)::DECIMAL(20, 2) AS lost_revenue
FROM (
    SELECT 'customer' AS dimension, customer_id AS key_id, total_price
    FROM stored_fact ANTI JOIN stored_customer USING (customer_id)
    UNION ALL SELECT 'product', product_id, total_price
    FROM stored_fact ANTI JOIN stored_product USING (product_id)
    UNION ALL SELECT 'seller', seller_id, total_price
    FROM stored_fact ANTI JOIN stored_seller USING (seller_id)
)
GROUP BY dimension, key_id
