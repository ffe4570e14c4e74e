-- Sessions per IP and host: a row more than five minutes after the previous one starts a new one.
WITH parsed AS (
       SELECT *, CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                      THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_timestamp
       FROM request_log),
     rows AS (SELECT DISTINCT * FROM parsed WHERE event_timestamp IS NOT NULL),
     marked AS (
       SELECT ip, host, event_timestamp,
              CASE WHEN lag(event_timestamp) OVER w IS NULL
                     OR event_timestamp - lag(event_timestamp) OVER w > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS starts
       FROM rows WINDOW w AS (PARTITION BY ip, host ORDER BY event_timestamp)),
     numbered AS (SELECT *, sum(starts) OVER (PARTITION BY ip, host ORDER BY event_timestamp
                                              ROWS UNBOUNDED PRECEDING) AS session_no FROM marked),
     sessions AS (
       SELECT ip, host, min(event_timestamp) AS session_start, max(event_timestamp) + INTERVAL 5 MINUTE AS session_end,
              count(*) AS num_events
       FROM numbered GROUP BY ip, host, session_no)
SELECT * FROM sessions
