-- Calendar of every date joined to the activity of the 30 days before it.
WITH active AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS dt FROM web_events WHERE user_id IS NOT NULL),
     bounds AS (SELECT min(CAST(event_time AS DATE)) AS lo, max(CAST(event_time AS DATE)) AS hi FROM web_events),
     cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds)
SELECT c.date,
       count(DISTINCT CASE WHEN a.dt = c.date THEN a.user_id END) AS dau,
       count(DISTINCT CASE WHEN a.dt BETWEEN c.date - 6 AND c.date THEN a.user_id END) AS wau,
       count(DISTINCT CASE WHEN a.dt BETWEEN c.date - 29 AND c.date THEN a.user_id END) AS mau
FROM cal c LEFT JOIN active a ON a.dt BETWEEN c.date - 29 AND c.date
GROUP BY c.date
