WITH places AS (
    SELECT 'city' AS level, store_country, store_city, sum(sale_total_price) AS revenue
    FROM raw_sales GROUP BY store_country, store_city
    UNION ALL
    SELECT 'country', store_country, NULL, sum(sale_total_price)
    FROM raw_sales GROUP BY store_country
)
SELECT level, store_country, store_city, revenue::DECIMAL(20, 2) AS total_revenue,
       revenue / (SELECT nullif(sum(sale_total_price), 0) FROM raw_sales) AS revenue_share
FROM places
