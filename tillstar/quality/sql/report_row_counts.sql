SELECT table_name, total_rows AS row_count FROM {{reports_build}}
