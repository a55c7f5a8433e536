WITH days AS (
    SELECT sale_product_id AS product_id, sale_date AS day, product_price AS price,
           product_rating AS rating, product_reviews AS reviews
    FROM (FROM raw_sales UNION ALL BY NAME FROM sales_feed)
    WHERE product_id IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, day
        ORDER BY price DESC NULLS LAST, rating DESC NULLS LAST, reviews DESC NULLS LAST
    ) = 1
), starts AS (
    SELECT * FROM days
    WINDOW w AS (PARTITION BY product_id ORDER BY day)
    QUALIFY row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w
         OR rating IS DISTINCT FROM lag(rating) OVER w
         OR reviews IS DISTINCT FROM lag(reviews) OVER w
)
SELECT product_id, (row_number() OVER w)::INT AS version, day AS valid_from,
       lead(day) OVER w AS valid_to, price, rating, reviews
FROM starts
WINDOW w AS (PARTITION BY product_id ORDER BY day)
