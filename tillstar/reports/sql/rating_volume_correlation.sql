WITH points AS (
    SELECT coalesce(rating, 0) AS x, coalesce(sum(quantity), 0) AS y
    FROM {{dedup_dim_product}} LEFT JOIN {{fact_sales}} USING (product_id)
    GROUP BY product_id, rating
)
SELECT count(*) AS products,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), 0)::DOUBLE AS correlation_coefficient
FROM points
