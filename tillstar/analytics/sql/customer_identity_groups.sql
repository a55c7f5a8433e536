WITH RECURSIVE addresses AS MATERIALIZED (
    SELECT DISTINCT sale_customer_id AS customer_id,
           translate(trim(customer_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS address
    FROM raw_sales
    WHERE sale_customer_id IS NOT NULL AND contains(customer_email, '@')
), spokes AS MATERIALIZED (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY address) AS hub FROM addresses
), links AS MATERIALIZED (
    SELECT customer_id AS a, hub AS b FROM spokes UNION SELECT hub, customer_id FROM spokes
), accounts AS MATERIALIZED (
    SELECT sale_customer_id AS customer_id, coalesce(sum(sale_total_price), 0) AS spent
    FROM raw_sales
    WHERE sale_customer_id IS NOT NULL
    GROUP BY sale_customer_id
), reached AS (
    SELECT customer_id, customer_id AS origin FROM accounts
    UNION
    SELECT b, origin FROM reached JOIN links ON customer_id = a AND origin < b
)
SELECT customer_id, min(origin) AS person_id, count(*) OVER w AS accounts,
       (sum(spent) OVER w)::DECIMAL(20, 2) AS person_spent
FROM reached JOIN accounts USING (customer_id)
GROUP BY customer_id, spent
WINDOW w AS (PARTITION BY min(origin))
