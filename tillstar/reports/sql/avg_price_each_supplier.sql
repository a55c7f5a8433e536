SELECT supplier_name, count(DISTINCT sale_product_id) AS products, count(*) AS offers,
       round(round(sum(product_price) * 1000000 / count(product_price))::BIGINT * 0.000001, 2)
           ::DECIMAL(11, 2) AS avg_price
FROM (SELECT DISTINCT supplier_name, sale_product_id, product_price FROM raw_sales)
WHERE sale_product_id IS NOT NULL AND product_price IS NOT NULL
GROUP BY supplier_name
