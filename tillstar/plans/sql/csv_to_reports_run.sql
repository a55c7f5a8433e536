WITH raw_sales AS MATERIALIZED {{csv_load_replace}}, lines AS (SELECT * FROM csv_export)
SELECT *
FROM (
    SELECT if(table_name = 'raw', 'load', 'star') AS stage, table_name, row_count
    FROM {{star_schema_build}}
    UNION ALL
    SELECT 'reports', table_name, total_rows FROM {{reports_build}}
)
WHERE (SELECT bool_and(status IN ('loaded', 'header')) FROM {{csv_records}})
