-- Per host, the ascending distinct UTC dates with any traffic.
WITH last_day AS (SELECT max(CAST(event_time AS DATE)) AS d FROM web_events)
SELECT host,
       list_sort(list_distinct(list(CAST(event_time AS DATE)))) AS host_activity_datelist,
       (SELECT d FROM last_day) AS date
FROM web_events
GROUP BY host
