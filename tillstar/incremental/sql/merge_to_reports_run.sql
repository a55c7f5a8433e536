WITH raw_sales AS MATERIALIZED (
    SELECT * FROM main.raw_sales
    UNION ALL
    SELECT * EXCLUDE (feed_id, batch_no, received_at) FROM sales_feed
)
SELECT *, (SELECT max(batch_no) FROM sales_feed) AS last_batch
FROM {{marts_build}}
