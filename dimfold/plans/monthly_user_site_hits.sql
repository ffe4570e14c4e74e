-- Daily counts with NULL on idle days, the first date seen and the load partition.
WITH last_day AS (SELECT max(CAST(event_time AS DATE)) AS d FROM web_events),
     daily AS (SELECT user_id, CAST(event_time AS DATE) AS dt, count(*) AS n
               FROM web_events WHERE user_id IS NOT NULL GROUP BY user_id, dt),
     months AS (SELECT DISTINCT user_id, CAST(date_trunc('month', dt) AS DATE) AS month_start FROM daily),
     cal AS (SELECT user_id, month_start,
                    CAST(unnest(generate_series(month_start, least(last_day(month_start), (SELECT d FROM last_day)),
                                                INTERVAL 1 DAY)) AS DATE) AS day
             FROM months)
SELECT cal.user_id, list(daily.n ORDER BY cal.day) AS hit_array, cal.month_start,
       min(daily.dt) AS first_found_date,
       least(last_day(cal.month_start), (SELECT d FROM last_day)) AS date_partition
FROM cal LEFT JOIN daily ON daily.user_id = cal.user_id AND daily.dt = cal.day
GROUP BY cal.user_id, cal.month_start
