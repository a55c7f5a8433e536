SELECT name,
       (round(sum(rating) * 100000 / count(rating))::BIGINT * 0.00001)::DECIMAL(7, 5) AS avg_rating,
       sum(reviews)::BIGINT AS total_reviews
FROM {{dim_product}}
GROUP BY name
