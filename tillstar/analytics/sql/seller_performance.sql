WITH sellers AS (
    SELECT * FROM {{dim_seller}}
    QUALIFY row_number() OVER (
        PARTITION BY seller_id ORDER BY first_name, last_name, email, country, postal_code
    ) = 1
)
SELECT seller_id, first_name, last_name, country,
       coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS total_revenue, count(*) AS total_orders,
       count(DISTINCT customer_id) AS customers,
       (rank() OVER (PARTITION BY country ORDER BY total_revenue DESC))::INT AS country_rank
FROM {{fact_sales}} JOIN sellers USING (seller_id)
GROUP BY seller_id, first_name, last_name, country
