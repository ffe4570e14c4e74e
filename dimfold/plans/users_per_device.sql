WITH s AS (SELECT user_id, device_id, count(*) AS event_counts FROM web_events
           WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY user_id, device_id),
     dev AS (SELECT DISTINCT device_id, device_type FROM devices)
SELECT s.device_id, dev.device_type, list_sort(list(s.user_id)) AS users, CAST(sum(s.event_counts) AS BIGINT) AS total_hits
FROM s JOIN dev ON s.device_id = dev.device_id
GROUP BY s.device_id, dev.device_type
