-- Flags read from the low 32 bits of the bitmask (the last day itself is not counted).
WITH last_day AS (SELECT max(CAST(event_time AS DATE)) AS d FROM web_events),
     active AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS dt FROM web_events WHERE user_id IS NOT NULL),
     bits AS (
       SELECT user_id,
              CAST(COALESCE(SUM(CASE WHEN (SELECT d FROM last_day) - dt BETWEEN 0 AND 31
                                     THEN CAST(pow(2, 32 - ((SELECT d FROM last_day) - dt)) AS BIGINT) END), 0) AS BIGINT) AS datelist_int
       FROM active GROUP BY user_id)
SELECT user_id, datelist_int,
       CAST(bit_count(datelist_int & 4294967295) AS INTEGER) AS l32,
       CAST(bit_count(datelist_int & 4261412864) AS INTEGER) AS l7,
       bit_count(datelist_int & 4294967295) > 0 AS monthly_active,
       bit_count(datelist_int & 4261412864) > 0 AS weekly_active,
       (datelist_int & 33292288) <> 0 AS weekly_active_previous_week,
       (SELECT d FROM last_day) AS date
FROM bits
