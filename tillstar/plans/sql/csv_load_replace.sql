WITH lines AS (SELECT * FROM csv_export), parsed AS {{csv_records}}
SELECT * EXCLUDE (file_name, line_no, status, bad_column)
FROM parsed
WHERE status = 'loaded'
  AND NOT EXISTS (SELECT 1 FROM parsed WHERE status NOT IN ('loaded', 'header'))
