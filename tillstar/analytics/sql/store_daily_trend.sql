WITH days AS (
    SELECT store_name, sale_date, coalesce(sum(sale_total_price), 0)::DECIMAL(20, 2) AS day_revenue
    FROM raw_sales
    WHERE sale_date IS NOT NULL
    GROUP BY store_name, sale_date
)
SELECT *,
       (sum(day_revenue) OVER (w RANGE INTERVAL 6 DAY PRECEDING))::DECIMAL(20, 2) AS revenue_7d,
       (sum(day_revenue) OVER (w RANGE INTERVAL 27 DAY PRECEDING))::DECIMAL(20, 2) AS revenue_28d,
       (sum(day_revenue) OVER (PARTITION BY store_name, year(sale_date) ORDER BY sale_date))
           ::DECIMAL(20, 2) AS revenue_ytd
FROM days
WINDOW w AS (PARTITION BY store_name ORDER BY sale_date)
