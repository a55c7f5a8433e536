-- Every record of the files in the relation `lines`, with its status and typed values.
WITH quoting AS (
    SELECT *, length(line_text) - length(replace(line_text, '"', '')) AS quotes
    FROM lines
    WHERE file_name GLOB 'MOCK_DATA*.csv'
), marked AS (
    SELECT *, (sum(quotes) OVER (PARTITION BY file_name ORDER BY line_no) - quotes) % 2 = 0 AS starts
    FROM quoting
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY file_name ORDER BY line_no) AS record_no
    FROM marked
), records AS (
    SELECT file_name, record_no, min(line_no) AS line_no, sum(quotes) % 2 = 1 AS is_open,
           string_agg(line_text, chr(10) ORDER BY line_no) AS text
    FROM numbered
    GROUP BY file_name, record_no
), fields AS (
    SELECT *, '^ *[+-]?[0-9]+ *$' AS whole_number,
           [if(x LIKE '"%', replace(x[2:-2], '""', '"'), nullif(x, ''))
            FOR x IN regexp_extract_all(text || ',', '((?:[^,"]|"[^"]*")*),', 1)] AS f
    FROM records
), typed AS (
    SELECT file_name, line_no, record_no, is_open, f,
           try_cast(regexp_extract(f[1], whole_number) AS BIGINT) AS id,
           f[2] AS customer_first_name,
           f[3] AS customer_last_name,
           try_cast(regexp_extract(f[4], whole_number) AS INT) AS customer_age,
           f[5] AS customer_email,
           f[6] AS customer_country,
           f[7] AS customer_postal_code,
           f[8] AS customer_pet_type,
           f[9] AS customer_pet_name,
           f[10] AS customer_pet_breed,
           f[11] AS seller_first_name,
           f[12] AS seller_last_name,
           f[13] AS seller_email,
           f[14] AS seller_country,
           f[15] AS seller_postal_code,
           f[16] AS product_name,
           f[17] AS product_category,
           try_cast(f[18] AS DECIMAL(10, 2)) AS product_price,
           try_cast(regexp_extract(f[19], whole_number) AS INT) AS product_quantity,
           try_strptime(f[20], '%m/%d/%Y')::DATE AS sale_date,
           try_cast(regexp_extract(f[21], whole_number) AS BIGINT) AS sale_customer_id,
           try_cast(regexp_extract(f[22], whole_number) AS BIGINT) AS sale_seller_id,
           try_cast(regexp_extract(f[23], whole_number) AS BIGINT) AS sale_product_id,
           try_cast(regexp_extract(f[24], whole_number) AS INT) AS sale_quantity,
           try_cast(f[25] AS DECIMAL(10, 2)) AS sale_total_price,
           f[26] AS store_name,
           f[27] AS store_location,
           f[28] AS store_city,
           f[29] AS store_state,
           f[30] AS store_country,
           f[31] AS store_phone,
           f[32] AS store_email,
           f[33] AS pet_category,
           try_cast(f[34] AS DECIMAL(10, 2)) AS product_weight,
           f[35] AS product_color,
           f[36] AS product_size,
           f[37] AS product_brand,
           f[38] AS product_material,
           f[39] AS product_description,
           try_cast(f[40] AS DECIMAL(3, 1)) AS product_rating,
           try_cast(regexp_extract(f[41], whole_number) AS INT) AS product_reviews,
           try_strptime(f[42], '%m/%d/%Y')::DATE AS product_release_date,
           try_strptime(f[43], '%m/%d/%Y')::DATE AS product_expiry_date,
           f[44] AS supplier_name,
           f[45] AS supplier_contact,
           f[46] AS supplier_email,
           f[47] AS supplier_phone,
           f[48] AS supplier_address,
           f[49] AS supplier_city,
           f[50] AS supplier_country
    FROM fields
), checked AS (
    SELECT *, CASE
        WHEN is_open OR len(f) <> 50 THEN NULL
        WHEN f[1] IS NOT NULL AND id IS NULL THEN 'id'
        WHEN length(customer_first_name) > 100 THEN 'customer_first_name'
        WHEN length(customer_last_name) > 100 THEN 'customer_last_name'
        WHEN f[4] IS NOT NULL AND customer_age IS NULL THEN 'customer_age'
        WHEN length(customer_email) > 200 THEN 'customer_email'
        WHEN length(customer_country) > 100 THEN 'customer_country'
        WHEN length(customer_postal_code) > 20 THEN 'customer_postal_code'
        WHEN length(customer_pet_type) > 50 THEN 'customer_pet_type'
        WHEN length(customer_pet_name) > 100 THEN 'customer_pet_name'
        WHEN length(customer_pet_breed) > 100 THEN 'customer_pet_breed'
        WHEN length(seller_first_name) > 100 THEN 'seller_first_name'
        WHEN length(seller_last_name) > 100 THEN 'seller_last_name'
        WHEN length(seller_email) > 200 THEN 'seller_email'
        WHEN length(seller_country) > 100 THEN 'seller_country'
        WHEN length(seller_postal_code) > 20 THEN 'seller_postal_code'
        WHEN length(product_name) > 200 THEN 'product_name'
        WHEN length(product_category) > 100 THEN 'product_category'
        WHEN f[18] IS NOT NULL AND product_price IS NULL THEN 'product_price'
        WHEN f[19] IS NOT NULL AND product_quantity IS NULL THEN 'product_quantity'
        WHEN f[20] IS NOT NULL AND sale_date IS NULL THEN 'sale_date'
        WHEN f[21] IS NOT NULL AND sale_customer_id IS NULL THEN 'sale_customer_id'
        WHEN f[22] IS NOT NULL AND sale_seller_id IS NULL THEN 'sale_seller_id'
        WHEN f[23] IS NOT NULL AND sale_product_id IS NULL THEN 'sale_product_id'
        WHEN f[24] IS NOT NULL AND sale_quantity IS NULL THEN 'sale_quantity'
        WHEN f[25] IS NOT NULL AND sale_total_price IS NULL THEN 'sale_total_price'
        WHEN length(store_name) > 200 THEN 'store_name'
        WHEN length(store_location) > 200 THEN 'store_location'
        WHEN length(store_city) > 100 THEN 'store_city'
        WHEN length(store_state) > 50 THEN 'store_state'
        WHEN length(store_country) > 100 THEN 'store_country'
        WHEN length(store_phone) > 50 THEN 'store_phone'
        WHEN length(store_email) > 200 THEN 'store_email'
        WHEN length(pet_category) > 50 THEN 'pet_category'
        WHEN f[34] IS NOT NULL AND product_weight IS NULL THEN 'product_weight'
        WHEN length(product_color) > 50 THEN 'product_color'
        WHEN length(product_size) > 50 THEN 'product_size'
        WHEN length(product_brand) > 100 THEN 'product_brand'
        WHEN length(product_material) > 100 THEN 'product_material'
        WHEN f[40] IS NOT NULL AND product_rating IS NULL THEN 'product_rating'
        WHEN f[41] IS NOT NULL AND product_reviews IS NULL THEN 'product_reviews'
        WHEN f[42] IS NOT NULL AND product_release_date IS NULL THEN 'product_release_date'
        WHEN f[43] IS NOT NULL AND product_expiry_date IS NULL THEN 'product_expiry_date'
        WHEN length(supplier_name) > 200 THEN 'supplier_name'
        WHEN length(supplier_contact) > 200 THEN 'supplier_contact'
        WHEN length(supplier_email) > 200 THEN 'supplier_email'
        WHEN length(supplier_phone) > 50 THEN 'supplier_phone'
        WHEN length(supplier_city) > 100 THEN 'supplier_city'
        WHEN length(supplier_country) > 100 THEN 'supplier_country'
    END AS bad_column
    FROM typed
)
SELECT * EXCLUDE (record_no, is_open, f),
       CASE WHEN record_no = 1 THEN 'header'
            WHEN is_open THEN 'open_quote'
            WHEN len(f) <> 50 THEN 'field_count'
            WHEN bad_column IS NOT NULL THEN 'bad_value'
            ELSE 'loaded' END AS status
FROM checked
