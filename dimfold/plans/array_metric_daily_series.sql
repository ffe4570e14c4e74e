-- Each covered date of each month with user events, and the number of user events on it.
WITH last_day AS (SELECT max(CAST(event_time AS DATE)) AS d FROM web_events),
     daily AS (SELECT CAST(event_time AS DATE) AS dt, count(*) AS n
               FROM web_events WHERE user_id IS NOT NULL GROUP BY dt),
     months AS (SELECT DISTINCT CAST(date_trunc('month', dt) AS DATE) AS month_start FROM daily),
     cal AS (SELECT CAST(unnest(generate_series(month_start, least(last_day(month_start), (SELECT d FROM last_day)),
                                                INTERVAL 1 DAY)) AS DATE) AS date
             FROM months)
SELECT 'site_hits' AS metric_name, cal.date, CAST(COALESCE(daily.n, 0) AS DOUBLE) AS value
FROM cal LEFT JOIN daily ON daily.dt = cal.date
