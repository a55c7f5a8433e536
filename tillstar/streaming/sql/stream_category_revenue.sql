SELECT year, month, stored.product_id IS NOT NULL AS known_product, category,
       sum(total_price)::DECIMAL(20, 2) AS total_revenue, count(*) AS total_orders
FROM {{keyed_feed}} sale LEFT JOIN stored_product stored ON sale.product_id = stored.product_id
GROUP BY ALL
