-- 2^(32 - k) summed over distinct active dates k days before the last day (k = 0..31).
WITH last_day AS (SELECT max(CAST(event_time AS DATE)) AS d FROM web_events),
     active AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS dt FROM web_events WHERE user_id IS NOT NULL)
SELECT user_id,
       CAST(COALESCE(SUM(CASE WHEN (SELECT d FROM last_day) - dt BETWEEN 0 AND 31
                              THEN CAST(pow(2, 32 - ((SELECT d FROM last_day) - dt)) AS BIGINT) END), 0) AS BIGINT) AS datelist_int,
       (SELECT d FROM last_day) AS date
FROM active
GROUP BY user_id
