SELECT name, sum(quantity)::BIGINT AS total_sold
FROM {{fact_sales}} JOIN {{dim_product}} USING (product_id)
GROUP BY name
ORDER BY total_sold DESC NULLS LAST, name NULLS FIRST
LIMIT 10
