WITH per_id AS (
    SELECT product_id, count(*) AS versions,
           (round(sum(rating) * 100000 / count(rating))::BIGINT * 0.00001)::DECIMAL(7, 5)
               AS avg_rating
    FROM {{dim_product}}
    GROUP BY product_id
)
SELECT product_id, name, rating, reviews, versions, avg_rating
FROM {{dedup_dim_product}} JOIN per_id USING (product_id)
