WITH prices AS (
    SELECT sale_product_id, sale_date AS price_date, max(product_price) AS list_price
    FROM raw_sales
    WHERE sale_product_id IS NOT NULL AND sale_date IS NOT NULL AND product_price IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, product_id, seller_id, full_date, quantity, total_price, price_date, list_price,
       (list_price::DECIMAL(22, 2) * quantity - total_price)::DECIMAL(22, 2) AS discount
FROM stored_fact ASOF LEFT JOIN prices ON product_id = sale_product_id AND full_date >= price_date
