WITH RECURSIVE members AS MATERIALIZED {{basket_members}}, edges AS MATERIALIZED (
    SELECT a.product_id AS source, b.product_id AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM members a JOIN members b ON a.basket = b.basket AND a.product_id <> b.product_id
    GROUP BY 1, 2
), nodes AS MATERIALIZED (
    SELECT source AS product_id, count(*) AS neighbours, count(*) OVER () AS n
    FROM edges GROUP BY source
), scores AS (
    SELECT 0 AS iteration, product_id, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, target, n, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN edges ON product_id = source
    WHERE iteration < 20
    GROUP BY iteration, target, n
)
SELECT product_id, neighbours, score
FROM scores JOIN nodes USING (product_id)
WHERE iteration = 20
