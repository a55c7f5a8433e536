WITH deliveries AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (feed_id, batch_no, received_at))) AS content
    FROM sales_feed
), classed AS (
    SELECT *, CASE
        WHEN row_number() OVER (PARTITION BY content ORDER BY batch_no, feed_id) > 1 THEN 'resent'
        WHEN row_number() OVER (PARTITION BY id ORDER BY batch_no, feed_id) > 1 AND id IS NOT NULL
            THEN 'correction'
        ELSE 'new'
    END AS kind
    FROM deliveries
)
SELECT batch_no, count(*) AS row_count, count(*) FILTER (kind = 'new') AS new_lines,
       count(*) FILTER (kind = 'correction') AS corrections,
       count(*) FILTER (kind = 'resent') AS resent,
       count(*) FILTER (feed_id NOT IN (SELECT feed_id FROM {{keyed_feed}})) AS keyless_rows,
       count(*) FILTER (received_at::DATE - sale_date > 7) AS late_rows
FROM classed
GROUP BY batch_no
