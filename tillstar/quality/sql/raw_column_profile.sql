WITH described AS (
    SELECT {
        row_count: count(*),
        null_count: count(*) - count(COLUMNS(*)),
        distinct_count: count(DISTINCT COLUMNS(*)),
        is_text: typeof(min(COLUMNS(*))) = 'VARCHAR',
        lowest: min(COLUMNS(*))::TEXT,
        highest: max(COLUMNS(*))::TEXT,
        longest: max(length(COLUMNS(*)::TEXT))::INT
    }
    FROM raw_sales
)
SELECT column_name, c.row_count, c.null_count, c.distinct_count,
       if(c.is_text, NULL, c.lowest) AS min_value, if(c.is_text, NULL, c.highest) AS max_value,
       if(c.is_text, c.longest, NULL) AS max_length
FROM described UNPIVOT (c FOR column_name IN (COLUMNS(*)))
