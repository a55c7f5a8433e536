WITH RECURSIVE members AS MATERIALIZED {{basket_members}}, found AS (
    SELECT basket, [product_id] AS items FROM members
    UNION ALL
    SELECT found.basket, list_append(items, product_id)
    FROM found JOIN members ON found.basket = members.basket AND product_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, product_id) >= 3
)
SELECT array_to_string(items, ',') AS product_ids, len(items)::INT AS set_size, count(*) AS baskets
FROM found
WHERE len(items) >= 3
GROUP BY items
