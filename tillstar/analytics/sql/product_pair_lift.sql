WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM {{basket_members}}
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT max(basket) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 3
