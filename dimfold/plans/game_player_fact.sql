-- Box scores joined to their game with flags and decimal minutes.
WITH d AS (SELECT DISTINCT * FROM game_details),
     g AS (SELECT DISTINCT * FROM games),
     fact AS (
       SELECT g.game_date_est AS dim_game_date, g.season AS dim_season, d.game_id, d.team_id, d.player_id,
              d.player_name AS dim_player_name, d.start_position AS dim_start_position,
              d.team_id = g.home_team_id AS dim_is_playing_at_home,
              COALESCE(position('DNP' IN d.comment) > 0, false) AS dim_did_not_play,
              COALESCE(position('DND' IN d.comment) > 0, false) AS dim_did_not_dress,
              COALESCE(position('NWT' IN d.comment) > 0, false) AS dim_not_with_team,
              CASE WHEN regexp_full_match(d.min, '[0-9]+') THEN CAST(d.min AS DOUBLE)
                   WHEN regexp_full_match(d.min, '[0-9]+:[0-9]+(:.*)?')
                   THEN CAST(split_part(d.min, ':', 1) AS DOUBLE) + CAST(split_part(d.min, ':', 2) AS DOUBLE) / 60
              END AS m_minutes,
              d.fgm AS m_fgm, d.fga AS m_fga, d.fg3m AS m_fg3m, d.fg3a AS m_fg3a, d.ftm AS m_ftm, d.fta AS m_fta,
              d.oreb AS m_oreb, d.dreb AS m_dreb, d.reb AS m_reb, d.ast AS m_ast, d.stl AS m_stl, d.blk AS m_blk,
              d."TO" AS m_turnovers, d.pf AS m_pf, d.pts AS m_pts, d.plus_minus AS m_plus_minus,
              g.home_team_wins
       FROM d JOIN g ON d.game_id = g.game_id)
SELECT * EXCLUDE (home_team_wins) FROM fact
