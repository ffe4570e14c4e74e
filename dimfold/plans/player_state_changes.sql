-- Transition of activity between consecutive snapshots.
WITH last_season AS (SELECT max(season) AS e FROM player_seasons),
     firsts AS (SELECT player_name, min(season) AS first_s FROM player_seasons GROUP BY player_name),
     spine AS (SELECT player_name, first_s, unnest(range(first_s, (SELECT e FROM last_season) + 1)) AS current_season FROM firsts),
     hist AS (
       SELECT s.player_name, s.first_s, s.current_season,
              list(struct_pack(season := p.season, pts := p.pts, ast := p.ast, reb := p.reb, weight := p.weight)
                   ORDER BY p.season) AS seasons,
              max(p.season) AS last_s
       FROM spine s JOIN player_seasons p ON p.player_name = s.player_name AND p.season <= s.current_season
       GROUP BY s.player_name, s.first_s, s.current_season),
     snaps AS (
       SELECT h.player_name, st.height, st.college, st.country, st.draft_year, st.draft_round, st.draft_number,
              h.seasons,
              CASE WHEN lp.pts > 20 THEN 'star' WHEN lp.pts > 15 THEN 'good' WHEN lp.pts > 10 THEN 'average'
                   ELSE 'bad' END AS scoring_class,
              CAST(h.current_season - h.last_s AS INTEGER) AS years_since_last_active,
              h.last_s = h.current_season AS is_active,
              CAST(h.current_season AS INTEGER) AS current_season
       FROM hist h
       JOIN player_seasons st ON st.player_name = h.player_name AND st.season = h.first_s
       JOIN player_seasons lp ON lp.player_name = h.player_name AND lp.season = h.last_s)
SELECT player_name, current_season, is_active,
       CASE WHEN prev IS NULL THEN 'New'
            WHEN prev AND is_active THEN 'Continued Playing'
            WHEN prev AND NOT is_active THEN 'Retired'
            WHEN NOT prev AND is_active THEN 'Returned from Retirement'
            ELSE 'Stayed Retired' END AS state
FROM (SELECT *, lag(is_active) OVER (PARTITION BY player_name ORDER BY current_season) AS prev FROM snaps)
