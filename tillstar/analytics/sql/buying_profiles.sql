SELECT customer_id, (DATE '2024-01-01' - max(full_date))::INT AS recency_days,
       count(DISTINCT full_date) AS frequency,
       coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS monetary
FROM {{fact_sales}}
WHERE full_date < DATE '2024-01-01'
GROUP BY customer_id
