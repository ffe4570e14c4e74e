WITH s AS (SELECT user_id, device_id, count(*) AS event_counts FROM web_events
           WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY user_id, device_id)
SELECT user_id, list_sort(list(device_id)) AS devices, max(event_counts) AS max_device_hits,
       CAST(sum(event_counts) AS BIGINT) AS total_hits
FROM s GROUP BY user_id
