SELECT DISTINCT sale_seller_id AS seller_id, seller_first_name AS first_name,
       seller_last_name AS last_name, seller_email AS email, seller_country AS country,
       seller_postal_code AS postal_code
FROM raw_sales
WHERE sale_seller_id IS NOT NULL
