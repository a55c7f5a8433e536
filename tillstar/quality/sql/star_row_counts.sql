SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM stored_customer
UNION ALL SELECT 'dim_product', count(*) FROM stored_product
UNION ALL SELECT 'dim_seller', count(*) FROM stored_seller
UNION ALL SELECT 'dim_date', count(DISTINCT full_date) FROM stored_fact
UNION ALL SELECT 'fact_sales', count(*) FROM stored_fact
