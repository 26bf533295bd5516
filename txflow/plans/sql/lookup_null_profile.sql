-- Per lookup column: rows, NULLs, blank values, padded values, distinct non-NULL values.
WITH cells AS (
    SELECT 'user' AS lookup, 'user_id' AS "column", user_id AS value FROM user_lookup
    UNION ALL SELECT 'user', 'user_name', user_name FROM user_lookup
    UNION ALL SELECT 'user', 'user_email', user_email FROM user_lookup
    UNION ALL SELECT 'product', 'product_id', product_id FROM product_lookup
    UNION ALL SELECT 'product', 'product_name', product_name FROM product_lookup
    UNION ALL SELECT 'product', 'product_category', product_category FROM product_lookup
)
SELECT lookup, "column", count(*) AS "rows",
       count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value IS NOT NULL AND regexp_full_match(value, '[ \t\r\n]*')) AS blank,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT regexp_full_match(value, '[ \t\r\n]*')
                        AND (regexp_matches(value, '^[ \t\r\n]') OR regexp_matches(value, '[ \t\r\n]$'))) AS padded,
       count(DISTINCT value) AS distinct_values
FROM cells
GROUP BY lookup, "column"
