-- Hits at four grains, unioned.
WITH dev AS (SELECT DISTINCT * FROM devices),
     j AS (SELECT COALESCE(d.os_type, 'unknown') AS os_type, COALESCE(d.device_type, 'unknown') AS device_type,
                  COALESCE(d.browser_type, 'unknown') AS browser_type
           FROM web_events e JOIN dev d ON e.device_id = d.device_id)
SELECT 'os_type__device_type__browser' AS aggregation_level, os_type, device_type, browser_type, count(*) AS number_of_hits
FROM j GROUP BY os_type, device_type, browser_type
UNION ALL
SELECT 'os_type', os_type, '(overall)', '(overall)', count(*) FROM j GROUP BY os_type
UNION ALL
SELECT 'device_type', '(overall)', device_type, '(overall)', count(*) FROM j GROUP BY device_type
UNION ALL
SELECT 'browser_type', '(overall)', '(overall)', browser_type, count(*) FROM j GROUP BY browser_type
