-- The sale lines that have all four keys, with the fact's column names beside their own.
SELECT *, sale_customer_id AS customer_id, sale_product_id AS product_id,
       sale_seller_id AS seller_id, sale_quantity AS quantity, sale_total_price AS total_price,
       sale_date AS full_date, strftime(sale_date, '%Y%m%d')::INT AS date_id,
       year(sale_date)::INT AS year, month(sale_date)::INT AS month
FROM raw_sales
WHERE sale_customer_id IS NOT NULL AND sale_product_id IS NOT NULL
  AND sale_seller_id IS NOT NULL AND sale_date IS NOT NULL
