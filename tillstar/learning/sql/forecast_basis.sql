-- The rows of the category forecast, without the forecast itself.
SELECT product_category AS category, 2023 AS year, target::INT AS month,
       coalesce(sum(total_price) FILTER (year = 2023 AND month = target), 0)::DECIMAL(20, 2)
           AS actual_revenue,
       coalesce(sum(total_price) FILTER (full_date BETWEEN '2022-10-01' AND '2023-09-30'), 0) / 12
           AS baseline_revenue
FROM (SELECT *, unnest([10, 11, 12]) AS target FROM {{keyed_sales}})
GROUP BY product_category, target
HAVING min(full_date) < '2023-10-01'
