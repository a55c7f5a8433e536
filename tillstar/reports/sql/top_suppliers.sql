SELECT supplier_name, sum(sale_total_price)::DECIMAL(20, 2) AS total_revenue
FROM raw_sales
GROUP BY supplier_name
ORDER BY total_revenue DESC NULLS LAST, supplier_name NULLS FIRST
LIMIT 5
