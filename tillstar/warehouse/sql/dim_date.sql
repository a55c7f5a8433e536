SELECT DISTINCT sale_date AS full_date, strftime(sale_date, '%Y%m%d')::INT AS date_id,
       year(sale_date)::INT AS year, quarter(sale_date)::INT AS quarter,
       month(sale_date)::INT AS month, day(sale_date)::INT AS day,
       weekofyear(sale_date)::INT AS week_of_year
FROM raw_sales
WHERE sale_date IS NOT NULL
