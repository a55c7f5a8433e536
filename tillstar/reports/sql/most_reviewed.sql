SELECT name, sum(reviews)::BIGINT AS total_reviews
FROM {{dim_product}}
GROUP BY name
ORDER BY total_reviews DESC NULLS LAST, name NULLS FIRST
LIMIT 20
