WITH products AS (
    SELECT year, quarter(sale_date)::INT AS quarter, product_category AS category, product_id,
           sum(quantity)::BIGINT AS total_sold, sum(total_price)::DECIMAL(20, 2) AS total_revenue
    FROM {{keyed_sales}}
    GROUP BY ALL
)
SELECT year, quarter, category, (row_number() OVER w)::INT AS sales_rank, product_id, total_sold,
       total_revenue
FROM products
WINDOW w AS (PARTITION BY year, quarter, category ORDER BY total_sold DESC NULLS LAST, product_id)
QUALIFY sales_rank <= 3
