SELECT 'sale' AS table_name, count(*) AS row_count,
       sum(total_price)::DECIMAL(20, 2) AS total_revenue
FROM {{fact_sales}}
UNION ALL SELECT 'rejoined', count(*), sum(total_price)::DECIMAL(20, 2) FROM {{fact_sales}}
UNION ALL SELECT 'customer', count(*), NULL FROM {{dim_customer}}
UNION ALL SELECT 'product', count(*), NULL FROM {{dim_product}}
UNION ALL SELECT 'seller', count(*), NULL FROM {{dim_seller}}
UNION ALL SELECT 'date', count(*), NULL FROM {{dim_date}}
UNION ALL SELECT 'category', count(DISTINCT product_category), NULL FROM raw_sales
UNION ALL SELECT 'brand', count(DISTINCT product_brand), NULL FROM raw_sales
UNION ALL SELECT 'country', count(DISTINCT name), NULL FROM (
    SELECT unnest([customer_country, seller_country, store_country, supplier_country]) AS name
    FROM raw_sales
)
UNION ALL SELECT 'city', count(store_city), NULL FROM (
    SELECT store_city, store_country FROM raw_sales
    UNION SELECT supplier_city, supplier_country FROM raw_sales
)
UNION ALL SELECT 'store', count(coalesce(*COLUMNS(*))), NULL
FROM (SELECT DISTINCT COLUMNS('^store_') FROM raw_sales)
UNION ALL SELECT 'supplier', count(coalesce(*COLUMNS(*))), NULL
FROM (SELECT DISTINCT COLUMNS('^supplier_') FROM raw_sales)
