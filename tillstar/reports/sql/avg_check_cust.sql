SELECT first_name, last_name,
       round(round(sum(total_price) * 1000000 / count(total_price))::BIGINT * 0.000001, 2)
           ::DECIMAL(11, 2) AS avg_check
FROM {{fact_sales}} JOIN {{dim_customer}} USING (customer_id)
GROUP BY first_name, last_name
ORDER BY avg_check DESC NULLS LAST, first_name NULLS FIRST, last_name NULLS FIRST
LIMIT 50
