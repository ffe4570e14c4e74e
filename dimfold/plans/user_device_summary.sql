SELECT user_id, device_id, count(*) AS event_counts, list_sort(list_distinct(list(host))) AS host_array
FROM web_events
WHERE user_id IS NOT NULL AND device_id IS NOT NULL
GROUP BY user_id, device_id
