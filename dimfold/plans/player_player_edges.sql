-- Every pair of players in a game, larger id first.
WITH d AS (SELECT DISTINCT game_id, team_id, player_id, pts FROM game_details)
SELECT a.player_id AS subject_player_id, b.player_id AS object_player_id,
       CASE WHEN a.team_id = b.team_id THEN 'shares_team' ELSE 'plays_against' END AS edge_type,
       count(DISTINCT a.game_id) AS num_games,
       sum(COALESCE(CAST(a.pts AS DOUBLE), 0)) AS subject_points,
       sum(COALESCE(CAST(b.pts AS DOUBLE), 0)) AS object_points
FROM d a JOIN d b ON a.game_id = b.game_id AND a.player_id > b.player_id
GROUP BY 1, 2, 3
