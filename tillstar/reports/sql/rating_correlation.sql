SELECT if(min(x) < max(x) AND min(y) < max(y), corr(x, y), 0)::DOUBLE AS correlation_coefficient
FROM (SELECT coalesce(rating, 0) AS x, coalesce(reviews, 0) AS y FROM {{dim_product}})
