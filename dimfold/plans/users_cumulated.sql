-- Per user, the ascending distinct UTC dates with events, as of the last event date.
WITH last_day AS (SELECT max(CAST(event_time AS DATE)) AS d FROM web_events)
SELECT user_id,
       list_sort(list_distinct(list(CAST(event_time AS DATE)))) AS dates_active,
       (SELECT d FROM last_day) AS date
FROM web_events
WHERE user_id IS NOT NULL
GROUP BY user_id
