WITH raw_sales AS (SELECT * FROM sales_feed)
SELECT *, rows_before + rows_added AS rows_after
FROM (
    SELECT 'fact_sales', (SELECT count(*) FROM stored_fact), count(*) FROM {{fact_sales}}
    UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM stored_customer), count(*)
    FROM ({{dim_customer}} EXCEPT FROM stored_customer)
    UNION ALL SELECT 'dim_product', (SELECT count(*) FROM stored_product), count(*)
    FROM ({{dim_product}} EXCEPT FROM stored_product)
    UNION ALL SELECT 'dim_seller', (SELECT count(*) FROM stored_seller), count(*)
    FROM ({{dim_seller}} EXCEPT FROM stored_seller)
    UNION ALL SELECT 'dim_date', (SELECT count(DISTINCT full_date) FROM stored_fact), count(*)
    FROM {{dim_date}} ANTI JOIN stored_fact USING (full_date)
) counts (table_name, rows_before, rows_added)
