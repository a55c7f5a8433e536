SELECT DISTINCT sale_product_id AS product_id, product_name AS name, product_category AS category,
       product_price AS price, product_brand AS brand, product_color AS color,
       product_size AS size, product_material AS material, product_weight AS weight,
       product_rating AS rating, product_reviews AS reviews, product_release_date AS release_date,
       product_expiry_date AS expiry_date
FROM raw_sales
WHERE sale_product_id IS NOT NULL
