WITH rebuilt AS {{dim_product}}, fates AS (
    SELECT product_id, 'added' AS fate FROM (FROM rebuilt EXCEPT FROM stored_product)
    UNION ALL SELECT product_id, 'removed' FROM (FROM stored_product EXCEPT FROM rebuilt)
    UNION ALL SELECT product_id, 'kept' FROM (FROM stored_product INTERSECT FROM rebuilt)
)
SELECT product_id, if(count(DISTINCT fate) = 1, min(fate), 'changed') AS change_type,
       count(*) FILTER (fate = 'added') AS rows_added,
       count(*) FILTER (fate = 'removed') AS rows_removed,
       count(*) FILTER (fate = 'kept') AS rows_kept
FROM fates
GROUP BY product_id
HAVING bool_or(fate <> 'kept')
