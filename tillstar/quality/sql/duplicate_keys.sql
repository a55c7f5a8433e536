SELECT dimension, key_id, count(*) AS versions
FROM (
    SELECT 'dim_customer' AS dimension, customer_id AS key_id FROM {{dim_customer}}
    UNION ALL SELECT 'dim_product', product_id FROM {{dim_product}}
    UNION ALL SELECT 'dim_seller', seller_id FROM {{dim_seller}}
)
GROUP BY dimension, key_id
HAVING count(*) > 1
