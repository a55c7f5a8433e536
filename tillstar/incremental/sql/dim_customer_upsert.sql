WITH stored AS (
    SELECT * FROM stored_customer
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY first_name, last_name, age, email, country, postal_code, pet_type, pet_name,
                 pet_breed
    ) = 1
), winners AS (
    SELECT sale_customer_id, customer_first_name, customer_last_name, customer_age, customer_email,
           customer_country, customer_postal_code, customer_pet_type, customer_pet_name,
           customer_pet_breed, sale_date
    FROM sales_feed
    WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sale_customer_id ORDER BY sale_date DESC, feed_id DESC
    ) = 1
)
SELECT *, NULL::DATE AS as_of, 'kept' AS action
FROM stored ANTI JOIN winners ON customer_id = sale_customer_id
UNION ALL
SELECT *, if(sale_customer_id IN (SELECT customer_id FROM stored), 'updated', 'inserted')
FROM winners
