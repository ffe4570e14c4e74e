WITH visits AS (SELECT DISTINCT user_id, event_time, url FROM web_events WHERE user_id IS NOT NULL AND url IS NOT NULL),
     steps AS (SELECT *, lead(url) OVER (PARTITION BY user_id, CAST(event_time AS DATE) ORDER BY event_time, url) AS next_url FROM visits)
SELECT url, next_url, count(*) AS num_visits, count(DISTINCT user_id) AS num_users,
       count(*) / CAST(sum(count(*)) OVER (PARTITION BY url) AS DOUBLE) AS share
FROM steps GROUP BY url, next_url
