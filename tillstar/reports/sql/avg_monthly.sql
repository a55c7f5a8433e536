SELECT year, month,
       round(round(sum(total_price) * 1000000 / count(total_price))::BIGINT * 0.000001, 2)
           ::DECIMAL(11, 2) AS avg_order_value
FROM {{fact_sales}} JOIN {{dim_date}} USING (date_id)
GROUP BY year, month
