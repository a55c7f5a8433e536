WITH years AS (
    SELECT category_key, product_id, year, sum(quantity) AS units,
           coalesce(sum(total_price), 0) AS revenue
    FROM (SELECT *, [product_category] AS category_key FROM {{keyed_sales}})
    GROUP BY ALL
), compared AS (
    SELECT category_key[1] AS category, year, revenue, prev_revenue,
           coalesce(revenue, 0) - coalesce(prev_revenue, 0) AS change,
           coalesce(units > 0 AND prev_units > 0, false) AS sold_in_both,
           prev_revenue::DOUBLE / prev_units * (units - prev_units) AS at_earlier_price
    FROM years
    FULL JOIN (
        SELECT category_key, product_id, year + 1 AS year, units AS prev_units,
               revenue AS prev_revenue
        FROM years
    ) USING (category_key, product_id, year)
)
SELECT category, year, coalesce(sum(prev_revenue), 0)::DECIMAL(20, 2) AS prev_revenue,
       sum(if(sold_in_both, at_earlier_price, 0)) AS volume_effect,
       sum(if(sold_in_both, change, 0)) - volume_effect AS price_effect,
       sum(if(sold_in_both, 0, change))::DECIMAL(20, 2) AS range_effect,
       coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS total_revenue
FROM compared
WHERE year IN (SELECT year FROM years) AND year - 1 IN (SELECT year FROM years)
GROUP BY category, year
