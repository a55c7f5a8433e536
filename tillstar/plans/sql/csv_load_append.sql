WITH lines AS (SELECT * FROM csv_upload), files AS (
    SELECT file_name, bool_and(status IN ('loaded', 'header')) AS loaded,
           if(loaded, count(*) - 1, 0) AS rows_added,
           if(loaded, sum(sale_total_price) FILTER (status = 'loaded'), NULL)::DECIMAL(20, 2)
               AS revenue_added
    FROM {{csv_records}}
    GROUP BY file_name
)
SELECT *, ((SELECT count(*) FROM raw_sales) + sum(rows_added) OVER ())::BIGINT AS table_rows
FROM files
