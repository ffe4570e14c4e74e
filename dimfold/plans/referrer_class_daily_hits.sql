WITH classed AS (
       SELECT CASE WHEN referrer LIKE '%linkedin%' THEN 'Linkedin' WHEN referrer LIKE '%t.co%' THEN 'Twitter'
                   WHEN referrer LIKE '%google%' THEN 'Google' WHEN referrer LIKE '%lnkd%' THEN 'Linkedin'
                   WHEN referrer LIKE '%kestrelworks%' THEN 'On Site' ELSE referrer END AS referrer,
              CAST(event_time AS DATE) AS event_date
       FROM web_events WHERE referrer IS NOT NULL AND device_id IN (SELECT device_id FROM devices))
SELECT referrer, event_date, count(*) AS hits FROM classed GROUP BY referrer, event_date
QUALIFY sum(count(*)) OVER (PARTITION BY referrer) > 500
