WITH log AS (SELECT DISTINCT * FROM web_events),
seen AS (
  SELECT device_id, event_time, min(user_id) AS user_id FROM log
  WHERE user_id IS NOT NULL AND device_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL)
SELECT h.url, h.referrer, h.device_id, h.host, h.event_time, s.user_id AS attributed_user_id, s.event_time AS last_seen_time
FROM log h ASOF LEFT JOIN seen s ON h.device_id = s.device_id AND h.event_time >= s.event_time
WHERE h.user_id IS NULL
