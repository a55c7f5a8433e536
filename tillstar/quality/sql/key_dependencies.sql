WITH cells AS (
    SELECT *, split_part(attribute, '_', 1) AS entity
    FROM (
        SELECT COLUMNS('^sale_.*_id$'), COLUMNS('^(customer|seller|product)_')::TEXT FROM raw_sales
    ) UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS('^(customer|seller|product)_')))
), counted AS (
    SELECT attribute, value, count(*) AS n,
           CASE entity WHEN 'customer' THEN sale_customer_id
                       WHEN 'seller' THEN sale_seller_id
                       ELSE sale_product_id END AS key_id
    FROM cells
    GROUP BY ALL
), per_key AS (
    SELECT attribute, key_id, count(*) AS variants, sum(n) - max(n) AS deviating
    FROM counted
    WHERE key_id IS NOT NULL
    GROUP BY ALL
)
SELECT 'sale_' || split_part(column_name, '_', 1) || '_id' AS key_column, column_name AS attribute,
       count(key_id) AS key_count, count(*) FILTER (variants > 1) AS conflicting_keys,
       coalesce(sum(deviating), 0)::BIGINT AS deviating_rows
FROM (DESCRIBE raw_sales) LEFT JOIN per_key ON column_name = attribute
WHERE regexp_matches(column_name, '^(customer|seller|product)_')
GROUP BY column_name
