-- Users per date, grain and lifecycle state.
WITH active AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS dt FROM web_events WHERE user_id IS NOT NULL),
     last_day AS (SELECT max(CAST(event_time AS DATE)) AS d FROM web_events),
     firsts AS (SELECT user_id, min(dt) AS first_d FROM active GROUP BY user_id),
     spine AS (SELECT user_id, first_d,
                      CAST(unnest(generate_series(first_d, (SELECT d FROM last_day), INTERVAL 1 DAY)) AS DATE) AS date
               FROM firsts),
     days AS (
       SELECT s.user_id, s.first_d, s.date,
              max(CASE WHEN a.dt < s.date THEN a.dt END) AS prev_d,
              bool_or(a.dt = s.date) AS is_active,
              max(a.dt) AS last_d,
              list_sort(list(a.dt)) AS dates_active
       FROM spine s JOIN active a ON a.user_id = s.user_id AND a.dt <= s.date
       GROUP BY s.user_id, s.first_d, s.date),
     states AS (
       SELECT user_id, first_d AS first_active_date, last_d AS last_active_date,
              CASE WHEN prev_d IS NULL THEN 'New'
                   WHEN is_active AND date - prev_d = 1 THEN 'Retained'
                   WHEN is_active THEN 'Resurrected'
                   WHEN date - prev_d = 1 THEN 'Churned'
                   ELSE 'Stale' END AS daily_active_state,
              CASE WHEN prev_d IS NULL THEN 'New'
                   WHEN date - prev_d <= 7 THEN 'Retained'
                   WHEN is_active THEN 'Resurrected'
                   WHEN date - prev_d = 8 THEN 'Churned'
                   ELSE 'Stale' END AS weekly_active_state,
              dates_active, date
       FROM days)
SELECT date, 'daily' AS grain, daily_active_state AS state, count(*) AS num_users FROM states GROUP BY 1, 2, 3
UNION ALL
SELECT date, 'weekly' AS grain, weekly_active_state AS state, count(*) AS num_users FROM states GROUP BY 1, 2, 3
