SELECT *
FROM {{dim_product}}
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY name, category, price, brand, color, size, material, weight, rating, reviews,
             release_date, expiry_date
) = 1
