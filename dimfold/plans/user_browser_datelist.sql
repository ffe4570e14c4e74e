-- Per user and browser type, the dates with events on known devices.
WITH last_day AS (SELECT max(CAST(event_time AS DATE)) AS d FROM web_events),
     dev AS (SELECT DISTINCT device_id, browser_type FROM devices)
SELECT e.user_id, v.browser_type,
       list_sort(list_distinct(list(CAST(e.event_time AS DATE)))) AS device_activity_datelist,
       (SELECT d FROM last_day) AS date
FROM web_events e JOIN dev v ON e.device_id = v.device_id
WHERE e.user_id IS NOT NULL
GROUP BY e.user_id, v.browser_type
