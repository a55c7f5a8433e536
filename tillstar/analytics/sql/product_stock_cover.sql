WITH lines AS (
    SELECT sale_product_id AS product_id, DATE '2024-01-01' - sale_date AS age, sale_quantity,
           product_quantity AS stock, product_expiry_date AS expiry_date
    FROM raw_sales
    WHERE sale_product_id IS NOT NULL AND sale_date < DATE '2024-01-01'
), latest AS (
    SELECT product_id, stock, expiry_date
    FROM lines
    WHERE stock IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY age, stock, expiry_date NULLS LAST
    ) = 1
), pace AS (
    SELECT product_id,
           greatest(coalesce(sum(sale_quantity) FILTER (age <= 90), 0), 0) / 90 AS units_per_day
    FROM lines
    GROUP BY product_id
)
SELECT *, stock / nullif(units_per_day, 0) AS days_of_cover,
       CASE WHEN expiry_date IS NOT NULL THEN
           greatest(stock - units_per_day * greatest(expiry_date - DATE '2024-01-01', 0), 0)
       END AS units_at_risk
FROM latest JOIN pace USING (product_id)
