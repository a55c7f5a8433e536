SELECT id, sale_customer_id, sale_product_id, sale_seller_id, sale_date, sale_total_price,
       store_name,
       concat_ws(',', if(sale_customer_id IS NULL, 'customer', NULL),
                 if(sale_product_id IS NULL, 'product', NULL),
                 if(sale_seller_id IS NULL, 'seller', NULL),
                 if(sale_date IS NULL, 'date', NULL)) AS missing
FROM raw_sales
WHERE missing <> ''
