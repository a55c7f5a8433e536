SELECT supplier_name,
       round(round(sum(product_price) * 1000000 / count(product_price))::BIGINT * 0.000001, 2)
           ::DECIMAL(11, 2) AS avg_price
FROM raw_sales
GROUP BY supplier_name
ORDER BY avg_price DESC NULLS LAST, supplier_name NULLS FIRST
LIMIT 20
