WITH months AS (
    SELECT product_category AS category, each_month::INT AS month,
           coalesce(sum(total_price) FILTER (month = each_month), 0)::DECIMAL(20, 2) AS total_revenue
    FROM (SELECT *, unnest(range(1, 13)) AS each_month FROM {{keyed_sales}})
    GROUP BY product_category, each_month
)
SELECT *,
       12 * total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY category), 0)
           AS seasonal_index
FROM months
