-- One product lookup row per product_id (NULL included): the greatest (product_name, product_category), NULL lowest.
SELECT product_id, product_name, product_category
FROM (
    SELECT product_id, product_name, product_category,
           row_number() OVER (PARTITION BY product_id ORDER BY product_name DESC NULLS LAST, product_category DESC NULLS LAST) AS pick
    FROM product_lookup
) AS ranked
WHERE pick = 1
