WITH versions AS (
    SELECT 'customer' AS dimension, customer_id AS key_id FROM {{dim_customer}}
    UNION ALL SELECT 'product', product_id FROM {{dim_product}}
    UNION ALL SELECT 'seller', seller_id FROM {{dim_seller}}
)
SELECT names.dimension, count(DISTINCT lacking.key_id) AS missing_ids,
       count(lacking.key_id) - count(versions.key_id) AS placeholders,
       count(lacking.key_id) AS rows_added
FROM (VALUES ('customer'), ('product'), ('seller')) names (dimension)
LEFT JOIN {{orphans}} lacking ON lacking.dimension = names.dimension
LEFT JOIN versions ON versions.dimension = lacking.dimension AND versions.key_id = lacking.key_id
GROUP BY names.dimension
