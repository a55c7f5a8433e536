WITH windows AS (
    SELECT received_at::DATE - back::INT AS window_start, product_id,
           coalesce(sum(quantity), 0)::BIGINT AS total_sold
    FROM (SELECT *, unnest(range(7)) AS back FROM {{keyed_feed}})
    GROUP BY ALL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY total_sold DESC, product_id))::INT
           AS sales_rank,
       product_id, total_sold
FROM windows
QUALIFY sales_rank <= 10
