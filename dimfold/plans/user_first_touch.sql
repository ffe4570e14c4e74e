-- Each user's earliest event, ties by host, url and referrer with NULLs last.
SELECT user_id, event_time AS first_event_time, host AS first_host, url AS first_url, referrer AS first_referrer,
       CASE WHEN referrer LIKE '%linkedin%' THEN 'Linkedin'
            WHEN referrer LIKE '%t.co%' THEN 'Twitter'
            WHEN referrer LIKE '%google%' THEN 'Google'
            WHEN referrer LIKE '%lnkd%' THEN 'Linkedin'
            WHEN referrer LIKE '%kestrelworks%' THEN 'On Site'
            ELSE referrer END AS referrer_class
FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                                   ORDER BY event_time, host NULLS LAST, url NULLS LAST, referrer NULLS LAST) AS rn
      FROM web_events WHERE user_id IS NOT NULL)
WHERE rn = 1
