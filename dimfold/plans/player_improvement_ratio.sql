-- First and latest played season of each player in the last snapshot.
WITH last_season AS (SELECT max(season) AS e FROM player_seasons),
     ends AS (SELECT player_name, min(season) AS first_s, max(season) AS last_s FROM player_seasons GROUP BY player_name)
SELECT e.player_name, f.pts AS first_pts, l.pts AS latest_pts,
       CAST(l.pts AS DOUBLE) / CASE WHEN f.pts = 0 THEN 1 ELSE CAST(f.pts AS DOUBLE) END AS improvement,
       e.last_s = (SELECT e FROM last_season) AS is_active,
       CAST((SELECT e FROM last_season) - e.last_s AS INTEGER) AS years_since_last_active
FROM ends e
JOIN player_seasons f ON f.player_name = e.player_name AND f.season = e.first_s
JOIN player_seasons l ON l.player_name = e.player_name AND l.season = e.last_s
