-- One user lookup row per user_id (NULL included): the greatest (user_name, user_email), NULL lowest.
SELECT user_id, user_name, user_email
FROM (
    SELECT user_id, user_name, user_email,
           row_number() OVER (PARTITION BY user_id ORDER BY user_name DESC NULLS LAST, user_email DESC NULLS LAST) AS pick
    FROM user_lookup
) AS ranked
WHERE pick = 1
