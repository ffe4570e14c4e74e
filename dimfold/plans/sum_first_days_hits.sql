-- The latest load partition holds the month of the last day; sum its first three days.
WITH last_day AS (SELECT max(CAST(event_time AS DATE)) AS d FROM web_events),
     m AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month_start FROM last_day),
     daily AS (SELECT CAST(event_time AS DATE) AS dt, count(*) AS n FROM web_events
               WHERE user_id IS NOT NULL GROUP BY dt)
SELECT m.month_start,
       CAST(COALESCE(sum(n) FILTER (WHERE dt = m.month_start), 0) AS BIGINT) AS num_hits_first_day,
       CAST(COALESCE(sum(n) FILTER (WHERE dt = m.month_start + 1 AND m.month_start + 1 <= (SELECT d FROM last_day)), 0) AS BIGINT) AS num_hits_second_day,
       CAST(COALESCE(sum(n) FILTER (WHERE dt = m.month_start + 2 AND m.month_start + 2 <= (SELECT d FROM last_day)), 0) AS BIGINT) AS num_hits_third_day
FROM m LEFT JOIN daily ON true
GROUP BY m.month_start
