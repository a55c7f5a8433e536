WITH marked AS (
    SELECT *, coalesce(
        if(sale_customer_id IS NULL, sale_date, max(sale_date) OVER (PARTITION BY sale_customer_id))
            < DATE '2022-01-01', false) AS erased
    FROM main.raw_sales
), raw_sales AS (
    SELECT * REPLACE (
        if(erased, NULL, customer_first_name) AS customer_first_name,
        if(erased, NULL, customer_last_name) AS customer_last_name,
        if(erased, NULL, customer_age) AS customer_age,
        if(erased, NULL, customer_email) AS customer_email,
        if(erased, NULL, customer_postal_code) AS customer_postal_code,
        if(erased, NULL, customer_pet_name) AS customer_pet_name
    )
    FROM marked
), counted AS (
    SELECT customer_id, count(*) AS versions FROM {{dim_customer}} GROUP BY customer_id
)
SELECT id, sale_date, sale_customer_id, sale_total_price, customer_first_name, customer_last_name,
       customer_age, customer_email, customer_country, customer_postal_code, customer_pet_type,
       customer_pet_name, customer_pet_breed, erased, coalesce(versions, 0) AS versions
FROM raw_sales LEFT JOIN counted ON customer_id = sale_customer_id
