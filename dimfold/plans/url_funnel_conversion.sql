-- Every visit paired with every later visit of the same user and day.
WITH visits AS (SELECT DISTINCT user_id, event_time, url FROM web_events WHERE user_id IS NOT NULL),
     followed AS (
       SELECT a.user_id, a.event_time, a.url,
              max(CASE WHEN b.url = '/api/v1/user' THEN 1 ELSE 0 END) AS converted
       FROM visits a JOIN visits b
         ON a.user_id = b.user_id
        AND CAST(a.event_time AS DATE) = CAST(b.event_time AS DATE)
        AND b.event_time > a.event_time
       GROUP BY a.user_id, a.event_time, a.url)
SELECT url, count(*) AS num_visits, CAST(sum(converted) AS BIGINT) AS num_converted,
       CAST(sum(converted) AS DOUBLE) / count(*) AS conversion_rate
FROM followed
GROUP BY url
HAVING count(*) > 100 AND sum(converted) > 0
