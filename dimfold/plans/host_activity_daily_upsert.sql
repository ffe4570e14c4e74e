-- Upserting the last day into the arrays of the earlier days equals the arrays over the whole log.
WITH last_day AS (SELECT max(CAST(event_time AS DATE)) AS d FROM web_events),
     daily AS (SELECT host, CAST(event_time AS DATE) AS dt, count(*) AS hits, count(DISTINCT user_id) AS visitors
               FROM web_events GROUP BY host, dt),
     months AS (SELECT DISTINCT host, CAST(date_trunc('month', dt) AS DATE) AS month_start FROM daily),
     cal AS (SELECT host, month_start,
                    CAST(unnest(generate_series(month_start, least(last_day(month_start), (SELECT d FROM last_day)),
                                                INTERVAL 1 DAY)) AS DATE) AS day
             FROM months)
SELECT cal.host, cal.month_start,
       list(CAST(COALESCE(daily.hits, 0) AS BIGINT) ORDER BY cal.day) AS hit_array,
       list(CAST(COALESCE(daily.visitors, 0) AS BIGINT) ORDER BY cal.day) AS unique_visitors
FROM cal LEFT JOIN daily ON daily.host = cal.host AND daily.dt = cal.day
GROUP BY cal.host, cal.month_start
