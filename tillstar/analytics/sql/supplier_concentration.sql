WITH shares AS (
    SELECT product_category AS category, supplier_name, sum(sale_total_price) AS revenue,
           revenue / sum(revenue) OVER (PARTITION BY product_category) AS share
    FROM raw_sales
    WHERE supplier_name IS NOT NULL
    GROUP BY product_category, supplier_name
    HAVING revenue > 0
)
SELECT category, count(*) AS suppliers, sum(revenue)::DECIMAL(20, 2) AS total_revenue,
       first(supplier_name ORDER BY revenue DESC, supplier_name) AS top_supplier,
       max(share) AS top_share, sum(share * share) AS concentration
FROM shares
GROUP BY category
