-- The 32-day bitmask per user and browser type; repeated days set their bit once.
WITH last_day AS (SELECT max(CAST(event_time AS DATE)) AS d FROM web_events),
     dev AS (SELECT DISTINCT device_id, browser_type FROM devices),
     active AS (
       SELECT DISTINCT e.user_id, v.browser_type, CAST(e.event_time AS DATE) AS dt
       FROM web_events e JOIN dev v ON e.device_id = v.device_id
       WHERE e.user_id IS NOT NULL)
SELECT user_id, browser_type,
       CAST(COALESCE(SUM(CASE WHEN (SELECT d FROM last_day) - dt BETWEEN 0 AND 31
                              THEN CAST(pow(2, 32 - ((SELECT d FROM last_day) - dt)) AS BIGINT) END), 0) AS BIGINT) AS datelist_int,
       (SELECT d FROM last_day) AS date
FROM active
GROUP BY user_id, browser_type
