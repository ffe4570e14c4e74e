SELECT player_id AS subject_identifier, 'player' AS subject_type, team_id AS object_identifier, 'team' AS object_type,
       'plays_on' AS edge_type, count(DISTINCT game_id) AS num_games, coalesce(sum(CAST(pts AS DOUBLE)), 0.0) AS total_points
FROM (SELECT DISTINCT * FROM game_details) GROUP BY player_id, team_id
