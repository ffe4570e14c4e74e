WITH dev AS (SELECT DISTINCT * FROM devices)
SELECT e.user_id, e.device_id, e.host, e.url, e.event_time, upper(d.browser_type) AS browser_type, d.os_type, d.device_type
FROM web_events e JOIN dev d ON e.device_id = d.device_id
WHERE e.user_id IS NOT NULL AND e.device_id IS NOT NULL
