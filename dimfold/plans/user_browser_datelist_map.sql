-- One row per user: browser type (NULL as 'unknown') -> ascending distinct active dates.
WITH last_day AS (SELECT max(CAST(event_time AS DATE)) AS d FROM web_events),
     dev AS (SELECT DISTINCT device_id, browser_type FROM devices),
     per_browser AS (
       SELECT e.user_id, COALESCE(v.browser_type, 'unknown') AS browser,
              list_sort(list_distinct(list(CAST(e.event_time AS DATE)))) AS dates
       FROM web_events e JOIN dev v ON e.device_id = v.device_id
       WHERE e.user_id IS NOT NULL
       GROUP BY 1, 2)
SELECT user_id, map_from_entries(list(struct_pack(k := browser, v := dates) ORDER BY browser)) AS device_activity,
       (SELECT d FROM last_day) AS date
FROM per_browser
GROUP BY user_id
