WITH rules (rule) AS (
    VALUES ('age_is_plausible'), ('email_is_an_address'), ('product_has_a_name'),
           ('price_is_positive'), ('rating_is_on_the_scale'), ('stock_is_not_negative'),
           ('amount_has_the_sign_of_quantity'), ('amount_is_within_list_price'),
           ('sold_after_release'), ('sold_before_expiry')
), tested AS (
    SELECT rule, id, sale_total_price, CASE rule
        WHEN 'age_is_plausible' THEN customer_age < 0 OR customer_age > 120
        WHEN 'email_is_an_address' THEN NOT regexp_matches(customer_email, '(?s).@.')
        WHEN 'product_has_a_name' THEN regexp_full_match(product_name, '(?i) *(n/a|null)? *')
        WHEN 'price_is_positive' THEN product_price <= 0
        WHEN 'rating_is_on_the_scale' THEN product_rating < 1 OR product_rating > 5
        WHEN 'stock_is_not_negative' THEN product_quantity < 0
        WHEN 'amount_has_the_sign_of_quantity' THEN sign(sale_total_price) * sign(sale_quantity) < 0
        WHEN 'amount_is_within_list_price'
            THEN abs(sale_total_price) > abs(product_price::DECIMAL(30, 2) * sale_quantity)
        WHEN 'sold_after_release' THEN sale_date < product_release_date
        WHEN 'sold_before_expiry' THEN sale_date > product_expiry_date
    END AS is_broken
    FROM rules LEFT JOIN raw_sales ON true
)
SELECT rule, count(is_broken) AS rows_checked, count(*) FILTER (is_broken) AS violations,
       coalesce(sum(sale_total_price) FILTER (is_broken), 0)::DECIMAL(20, 2) AS revenue_affected,
       min(id) FILTER (is_broken) AS example_id
FROM tested
GROUP BY rule
