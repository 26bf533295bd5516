-- Message ids delivered more than once, with the earliest publish time.
SELECT msg_id, count(*) AS deliveries, min(publish_time) AS publish_time
FROM topic_messages
GROUP BY msg_id
HAVING count(*) > 1
