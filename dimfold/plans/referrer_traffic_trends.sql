-- Referrer classes, daily counts and row-based rolling frames.
WITH dev AS (SELECT DISTINCT device_id FROM devices),
     e AS (
       SELECT CASE WHEN referrer LIKE '%linkedin%' THEN 'Linkedin'
                   WHEN referrer LIKE '%t.co%' THEN 'Twitter'
                   WHEN referrer LIKE '%google%' THEN 'Google'
                   WHEN referrer LIKE '%lnkd%' THEN 'Linkedin'
                   WHEN referrer LIKE '%kestrelworks%' THEN 'On Site'
                   ELSE referrer END AS referrer,
              url, CAST(event_time AS DATE) AS event_date
       FROM web_events w JOIN dev ON w.device_id = dev.device_id),
     c AS (SELECT referrer, url, event_date, count(*) AS count FROM e GROUP BY referrer, url, event_date),
     w AS (
       SELECT *,
              sum(count) OVER (PARTITION BY referrer, url ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS wk,
              sum(count) OVER (PARTITION BY referrer, url ORDER BY event_date ROWS BETWEEN 13 PRECEDING AND 6 PRECEDING) AS prev_wk,
              sum(count) OVER (PARTITION BY referrer, url, date_trunc('month', event_date)) AS month_total,
              sum(count) OVER (PARTITION BY referrer, url) AS total
       FROM c)
SELECT referrer, url, event_date, count,
       CAST(wk AS BIGINT) AS weekly_rolling_count,
       CAST(prev_wk AS BIGINT) AS previous_weekly_rolling_count,
       CAST(count AS DOUBLE) / month_total AS pct_of_month,
       CAST(count AS DOUBLE) / total AS pct_of_total
FROM w
WHERE total > 500 AND referrer IS NOT NULL
