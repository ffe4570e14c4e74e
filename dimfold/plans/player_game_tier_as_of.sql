-- An inequality join of facts to the type-2 history (built as in players_scd_backfill).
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
       JOIN player_seasons lp ON lp.player_name = h.player_name AND lp.season = h.last_s),
     history AS (SELECT player_name, scoring_class, is_active, CAST(min(current_season) AS INTEGER) AS start_season,
       CAST(max(current_season) AS INTEGER) AS end_season, CAST((SELECT e FROM last_season) AS INTEGER) AS current_season
FROM (SELECT *, sum(CASE WHEN changed THEN 1 ELSE 0 END) OVER (PARTITION BY player_name ORDER BY current_season) AS run
      FROM (SELECT *, (lag(scoring_class) OVER w IS DISTINCT FROM scoring_class)
                      OR (lag(is_active) OVER w IS DISTINCT FROM is_active)
                      OR lag(current_season) OVER w IS NULL AS changed
            FROM snaps WINDOW w AS (PARTITION BY player_name ORDER BY current_season)))
GROUP BY player_name, scoring_class, is_active, run),
     facts AS (SELECT d.game_id, d.team_id, d.player_id, d.player_name, g.season, d.pts
               FROM (SELECT DISTINCT * FROM game_details) d JOIN (SELECT DISTINCT * FROM games) g ON d.game_id = g.game_id)
SELECT f.game_id, f.team_id, f.player_id, f.player_name AS dim_player_name, CAST(f.season AS INTEGER) AS dim_season, f.pts AS m_pts,
       h.scoring_class, h.is_active, h.start_season, h.end_season
FROM facts f LEFT JOIN history h ON h.player_name = f.player_name AND f.season BETWEEN h.start_season AND h.end_season
