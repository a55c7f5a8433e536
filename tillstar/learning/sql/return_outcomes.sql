-- The rows of the return model, without the probability.
SELECT customer_id,
       (DATE '2023-07-01' - max(full_date) FILTER (full_date < '2023-07-01'))::INT AS recency_days,
       count(DISTINCT full_date) FILTER (full_date < '2023-07-01') AS frequency,
       bool_or(full_date BETWEEN '2023-07-01' AND '2023-12-31') AS returned
FROM {{fact_sales}}
GROUP BY customer_id
HAVING frequency > 0
