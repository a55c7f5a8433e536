WITH lines AS (SELECT * FROM csv_upload)
SELECT file_name, line_no, status, bad_column, if(status = 'loaded', id, NULL) AS id,
       if(status = 'loaded', sale_date, NULL) AS sale_date,
       if(status = 'loaded', sale_total_price, NULL) AS sale_total_price
FROM {{csv_records}}
WHERE status <> 'header'
