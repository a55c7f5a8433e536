WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(full_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM {{fact_sales}}
    GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, full_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(total_price)::DECIMAL(20, 2) AS total_revenue
FROM {{fact_sales}} JOIN cohorts USING (customer_id)
GROUP BY 1, 2, 3
