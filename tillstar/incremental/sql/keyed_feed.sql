-- The feed rows that have all four keys, with the fact's column names beside their own.
WITH raw_sales AS (SELECT * FROM sales_feed)
SELECT * FROM {{keyed_sales}}
