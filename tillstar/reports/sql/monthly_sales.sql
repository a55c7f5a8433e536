SELECT year, month, sum(total_price)::DECIMAL(20, 2) AS total_revenue, count(*) AS total_orders
FROM {{fact_sales}} JOIN {{dim_date}} USING (date_id)
GROUP BY year, month
