-- Daily processed events per host and country.
WITH parsed AS (
       SELECT *, CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                      THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_timestamp
       FROM request_log),
     processed AS (
       SELECT p.ip, p.event_timestamp AS event_time, p.referrer, p.host, p.url,
              CASE WHEN l.ip IS NULL THEN '{}'
                   ELSE CAST(json_object('country', COALESCE(l.country, ''), 'state', COALESCE(l.state, ''),
                                         'city', COALESCE(l.city, '')) AS VARCHAR) END AS geodata
       FROM parsed p LEFT JOIN ip_locations l ON p.ip = l.ip
       WHERE p.event_timestamp IS NOT NULL)
SELECT CAST(event_time AS DATE) AS date, host, COALESCE(json_extract_string(geodata, '$.country'), '') AS country,
       count(*) AS num_hits, count(DISTINCT ip) AS num_ips
FROM processed GROUP BY 1, 2, 3
