SELECT table_name, true AS written, total_rows, NULL::TEXT AS error
FROM (
    SELECT 'top_products', count(*) FROM {{top_products}}
    UNION ALL SELECT 'revenue_by_category', count(*) FROM {{revenue_by_category}}
    UNION ALL SELECT 'product_rating', count(*) FROM {{product_rating}}
    UNION ALL SELECT 'top_customers', count(*) FROM {{top_customers}}
    UNION ALL SELECT 'customers_country', count(*) FROM {{customers_country}}
    UNION ALL SELECT 'avg_check_cust', count(*) FROM {{avg_check_cust}}
    UNION ALL SELECT 'monthly_sales', count(*) FROM {{monthly_sales}}
    UNION ALL SELECT 'yearly_sales', count(*) FROM {{yearly_sales}}
    UNION ALL SELECT 'avg_monthly', count(*) FROM {{avg_monthly}}
    UNION ALL SELECT 'top_stores', count(*) FROM {{top_stores}}
    UNION ALL SELECT 'sales_city', count(*) FROM {{sales_city}}
    UNION ALL SELECT 'avg_check_store', count(*) FROM {{avg_check_store}}
    UNION ALL SELECT 'top_suppliers', count(*) FROM {{top_suppliers}}
    UNION ALL SELECT 'avg_price_supp', count(*) FROM {{avg_price_supp}}
    UNION ALL SELECT 'supplier_country', count(*) FROM {{supplier_country}}
    UNION ALL SELECT 'high_low_rating', count(*) FROM {{high_low_rating}}
    UNION ALL SELECT 'rating_correlation', count(*) FROM {{rating_correlation}}
    UNION ALL SELECT 'most_reviewed', count(*) FROM {{most_reviewed}}
) counts (table_name, total_rows)
