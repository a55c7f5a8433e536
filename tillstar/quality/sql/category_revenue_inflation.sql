WITH clean AS (
    SELECT category, sum(total_price) AS revenue
    FROM {{fact_sales}} JOIN {{dedup_dim_product}} USING (product_id)
    GROUP BY category
)
SELECT reported.category, coalesce(total_revenue, 0)::DECIMAL(20, 2) AS reported_revenue,
       coalesce(revenue, 0)::DECIMAL(20, 2) AS clean_revenue,
       (reported_revenue - clean_revenue)::DECIMAL(20, 2) AS excess_revenue
FROM {{revenue_by_category}} reported
LEFT JOIN clean ON reported.category IS NOT DISTINCT FROM clean.category
