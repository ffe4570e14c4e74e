-- Distinct valid records.
WITH parsed AS (
       SELECT *, CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                      THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_timestamp
       FROM request_log)
SELECT DISTINCT * FROM parsed WHERE event_timestamp IS NOT NULL
