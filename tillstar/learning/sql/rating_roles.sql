-- The rows of the rating model, without the prediction.
SELECT product_id,
       CASE WHEN rating IS NULL THEN 'unrated' WHEN product_id % 5 = 0 THEN 'test' ELSE 'train' END
           AS role,
       rating
FROM {{dedup_dim_product}}
