WITH d AS (SELECT DISTINCT * FROM game_details)
SELECT player_id AS subject_identifier, 'player' AS subject_type, game_id AS object_identifier, 'game' AS object_type,
       'plays_in' AS edge_type,
       CAST(json_object('start_position', start_position, 'pts', pts, 'team_id', team_id,
                        'team_abbreviation', team_abbreviation) AS VARCHAR) AS properties
FROM d
