-- Lookup keys with more than one row, and their distinct attribute pairs (two NULLs equal).
SELECT 'user' AS lookup, user_id AS "key", count(*) AS "rows",
       count(DISTINCT struct_pack(a := user_name, b := user_email)) AS versions
FROM user_lookup
GROUP BY user_id
HAVING count(*) > 1
UNION ALL
SELECT 'product' AS lookup, product_id AS "key", count(*) AS "rows",
       count(DISTINCT struct_pack(a := product_name, b := product_category)) AS versions
FROM product_lookup
GROUP BY product_id
HAVING count(*) > 1
