-- Weekly signup cohorts (Monday of the first active week) against every week since.
WITH active AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS dt FROM web_events WHERE user_id IS NOT NULL),
     last_day AS (SELECT max(CAST(event_time AS DATE)) AS d FROM web_events),
     cohorts AS (SELECT user_id, CAST(date_trunc('week', min(dt)) AS DATE) AS cohort_week FROM active GROUP BY user_id),
     sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week),
     weeks AS (SELECT cohort_week, cohort_size,
                      unnest(range(0, CAST(floor(((SELECT d FROM last_day) - cohort_week) / 7) AS BIGINT) + 1)) AS week_number
               FROM sizes)
SELECT w.cohort_week, CAST(w.week_number AS INTEGER) AS week_number, w.cohort_size,
       count(DISTINCT a.user_id) AS active_users,
       CAST(count(DISTINCT a.user_id) AS DOUBLE) / w.cohort_size AS retention
FROM weeks w
LEFT JOIN cohorts c ON c.cohort_week = w.cohort_week
LEFT JOIN active a ON a.user_id = c.user_id
                  AND a.dt >= w.cohort_week + CAST(7 * w.week_number AS INTEGER)
                  AND a.dt < w.cohort_week + CAST(7 * (w.week_number + 1) AS INTEGER)
GROUP BY w.cohort_week, w.week_number, w.cohort_size
