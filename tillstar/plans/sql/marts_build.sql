SELECT *
FROM (
    SELECT 'products', 'top_products', name, NULL,
        'total_sold', total_sold::DOUBLE FROM {{top_products}}
    UNION ALL SELECT 'products', 'revenue_by_category', category, NULL,
        'total_revenue', total_revenue::DOUBLE FROM {{revenue_by_category}}
    UNION ALL SELECT 'products', 'product_rating', name, NULL,
        'avg_rating', avg_rating::DOUBLE FROM {{product_rating}}
    UNION ALL SELECT 'products', 'product_rating', name, NULL,
        'total_reviews', total_reviews::DOUBLE FROM {{product_rating}}
    UNION ALL SELECT 'customers', 'top_customers', first_name, last_name,
        'total_spent', total_spent::DOUBLE FROM {{top_customers}}
    UNION ALL SELECT 'customers', 'customers_country', country, NULL,
        'customer_count', customer_count::DOUBLE FROM {{customers_country}}
    UNION ALL SELECT 'customers', 'avg_check_cust', first_name, last_name,
        'avg_check', avg_check::DOUBLE FROM {{avg_check_cust}}
    UNION ALL SELECT 'time', 'monthly_sales', year::TEXT, month::TEXT,
        'total_revenue', total_revenue::DOUBLE FROM {{monthly_sales}}
    UNION ALL SELECT 'time', 'monthly_sales', year::TEXT, month::TEXT,
        'total_orders', total_orders::DOUBLE FROM {{monthly_sales}}
    UNION ALL SELECT 'time', 'yearly_sales', year::TEXT, NULL,
        'total_revenue', total_revenue::DOUBLE FROM {{yearly_sales}}
    UNION ALL SELECT 'time', 'yearly_sales', year::TEXT, NULL,
        'total_orders', total_orders::DOUBLE FROM {{yearly_sales}}
    UNION ALL SELECT 'time', 'avg_monthly', year::TEXT, month::TEXT,
        'avg_order_value', avg_order_value::DOUBLE FROM {{avg_monthly}}
    UNION ALL SELECT 'stores', 'top_stores', store_name, NULL,
        'total_revenue', total_revenue::DOUBLE FROM {{top_stores}}
    UNION ALL SELECT 'stores', 'sales_city', store_city, store_country,
        'total_revenue', total_revenue::DOUBLE FROM {{sales_city}}
    UNION ALL SELECT 'stores', 'avg_check_store', store_name, NULL,
        'avg_check', avg_check::DOUBLE FROM {{avg_check_store}}
    UNION ALL SELECT 'suppliers', 'top_suppliers', supplier_name, NULL,
        'total_revenue', total_revenue::DOUBLE FROM {{top_suppliers}}
    UNION ALL SELECT 'suppliers', 'avg_price_supp', supplier_name, NULL,
        'avg_price', avg_price::DOUBLE FROM {{avg_price_supp}}
    UNION ALL SELECT 'suppliers', 'supplier_country', supplier_country, NULL,
        'total_revenue', total_revenue::DOUBLE FROM {{supplier_country}}
    UNION ALL SELECT 'quality', 'high_low_rating', name, rating_type,
        'rating', rating::DOUBLE FROM {{high_low_rating}}
    UNION ALL SELECT 'quality', 'rating_correlation', NULL, NULL,
        'correlation_coefficient', correlation_coefficient::DOUBLE FROM {{rating_correlation}}
    UNION ALL SELECT 'quality', 'most_reviewed', name, NULL,
        'total_reviews', total_reviews::DOUBLE FROM {{most_reviewed}}
) marts (mart, report, dim_1, dim_2, metric, value)
