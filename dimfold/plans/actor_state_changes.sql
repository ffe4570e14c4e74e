-- Activity transitions between consecutive yearly actor snapshots.
WITH last_year AS (SELECT max(year) AS e FROM actor_films),
     firsts AS (SELECT actorid, min(year) AS first_y FROM actor_films GROUP BY actorid),
     spine AS (SELECT actorid, unnest(range(first_y, (SELECT e FROM last_year) + 1)) AS year FROM firsts),
     snaps AS (SELECT s.actorid, CAST(s.year AS INTEGER) AS year,
                      EXISTS (SELECT 1 FROM actor_films f WHERE f.actorid = s.actorid AND f.year = s.year) AS is_active
               FROM spine s)
SELECT actorid, year, is_active,
       CASE WHEN prev IS NULL THEN 'New'
            WHEN prev AND is_active THEN 'Continued Playing'
            WHEN prev AND NOT is_active THEN 'Retired'
            WHEN NOT prev AND is_active THEN 'Returned from Retirement'
            ELSE 'Stayed Retired' END AS state
FROM (SELECT *, lag(is_active) OVER (PARTITION BY actorid ORDER BY year) AS prev FROM snaps)
