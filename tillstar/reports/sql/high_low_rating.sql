SELECT name, rating, if(rating = max(rating) OVER (), 'highest', 'lowest') AS rating_type
FROM {{dim_product}}
QUALIFY rating IN (max(rating) OVER (), min(rating) OVER ())
