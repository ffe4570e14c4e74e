WITH users AS (
  SELECT user_id, max(CASE WHEN url = '/api/v1/user' THEN 1 ELSE 0 END) AS converted,
         count(DISTINCT event_time::DATE) AS active_days, count(*) AS hits
  FROM (SELECT DISTINCT * FROM web_events WHERE user_id IS NOT NULL) GROUP BY user_id),
measured AS (
  SELECT user_id % 2 = 0 AS control, unnest(['converted', 'active_days', 'hits']) AS metric,
         unnest([converted::DOUBLE, active_days::DOUBLE, hits::DOUBLE]) AS value FROM users),
stats AS (
  SELECT metric, count(*) FILTER (control) AS nc, count(*) FILTER (NOT control) AS nt,
         avg(value) FILTER (control) AS mc, avg(value) FILTER (NOT control) AS mt,
         var_samp(value) FILTER (control) AS vc, var_samp(value) FILTER (NOT control) AS vt
  FROM measured GROUP BY metric)
SELECT metric, nc AS control_users, nt AS treatment_users, mc AS control_mean, mt AS treatment_mean, mt - mc AS difference,
       mt - mc - 1.96 * sqrt(vc / nc + vt / nt) AS ci_low, mt - mc + 1.96 * sqrt(vc / nc + vt / nt) AS ci_high
FROM stats
