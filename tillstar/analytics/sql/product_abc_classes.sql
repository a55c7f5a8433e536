WITH products AS (
    SELECT product_id, coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS total_revenue,
           greatest(total_revenue, 0) AS earned
    FROM {{fact_sales}}
    GROUP BY product_id
)
SELECT product_id, total_revenue, row_number() OVER w AS revenue_rank,
       (sum(earned) OVER w - earned)::DECIMAL(20, 2) AS revenue_before,
       CASE WHEN revenue_before < 0.8 * sum(earned) OVER () THEN 'A'
            WHEN revenue_before < 0.95 * sum(earned) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM products
WINDOW w AS (ORDER BY total_revenue DESC, product_id)
