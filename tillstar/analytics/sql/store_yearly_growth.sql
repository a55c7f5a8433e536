WITH years AS (
    SELECT store_name, year(sale_date)::INT AS year,
           coalesce(sum(sale_total_price), 0)::DECIMAL(20, 2) AS total_revenue
    FROM raw_sales
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, (rank() OVER (PARTITION BY year ORDER BY total_revenue DESC))::INT AS revenue_rank
    FROM years
)
SELECT this.*, prev.total_revenue AS prev_revenue, prev.revenue_rank AS prev_rank,
       100 * (this.total_revenue - prev_revenue) / nullif(prev_revenue, 0) AS growth_pct
FROM ranked this
LEFT JOIN ranked prev
       ON prev.store_name IS NOT DISTINCT FROM this.store_name AND prev.year = this.year - 1
