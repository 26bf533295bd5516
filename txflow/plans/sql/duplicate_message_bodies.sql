-- Identical payloads (byte for byte) published under more than one message id.
SELECT min(msg_id) AS first_msg_id, count(DISTINCT msg_id) AS msg_ids, count(*) AS deliveries,
       min(publish_time) AS first_publish, max(publish_time) AS last_publish,
       octet_length(value) AS value_bytes
FROM topic_messages
GROUP BY value
HAVING count(DISTINCT msg_id) > 1
