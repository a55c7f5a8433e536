SELECT first_name, last_name, sum(total_price)::DECIMAL(20, 2) AS total_spent
FROM {{fact_sales}} JOIN {{dim_customer}} USING (customer_id)
GROUP BY first_name, last_name
ORDER BY total_spent DESC NULLS LAST, first_name NULLS FIRST, last_name NULLS FIRST
LIMIT 10
