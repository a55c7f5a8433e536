WITH loaded AS (
    SELECT id, count(*) AS n, coalesce(sum(sale_total_price), 0)::DECIMAL(20, 2) AS revenue
    FROM raw_sales GROUP BY id
), once AS (
    SELECT id, count(*) AS n, coalesce(sum(sale_total_price), 0)::DECIMAL(20, 2) AS revenue
    FROM (SELECT DISTINCT * FROM raw_sales) GROUP BY id
)
SELECT id, loaded.n AS row_count, once.n AS distinct_rows, loaded.n - once.n AS surplus_rows,
       (loaded.revenue - once.revenue)::DECIMAL(20, 2) AS surplus_revenue
FROM loaded JOIN once USING (id)
WHERE loaded.n > 1
