WITH suppliers AS (
    SELECT supplier_name, count(*) AS lines, count(*) FILTER (sale_quantity < 0) AS refunds,
           coalesce(-sum(sale_total_price) FILTER (sale_quantity < 0), 0)::DECIMAL(20, 2)
               AS refunded
    FROM raw_sales
    WHERE sale_quantity IS NOT NULL
    GROUP BY supplier_name
)
SELECT *, refunds / lines AS refund_rate, sum(refunds) OVER () / sum(lines) OVER () AS chain_rate,
       refunds > lines * chain_rate + 3 * sqrt(lines * chain_rate * (1 - chain_rate)) AS stands_out
FROM suppliers
