SELECT store_name, sale_date, count(*) FILTER (NOT late) AS total_orders,
       coalesce(sum(sale_total_price) FILTER (NOT late), 0)::DECIMAL(20, 2) AS total_revenue,
       count(*) FILTER (late) AS late_orders,
       coalesce(sum(sale_total_price) FILTER (late), 0)::DECIMAL(20, 2) AS late_revenue
FROM (SELECT *, received_at::DATE - sale_date > 7 AS late FROM sales_feed)
WHERE sale_date IS NOT NULL
GROUP BY store_name, sale_date
