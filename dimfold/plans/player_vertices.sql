WITH d AS (SELECT DISTINCT * FROM game_details)
SELECT player_id AS identifier, 'player' AS type,
       CAST(json_object('player_name', min(player_name), 'number_of_games', count(DISTINCT game_id),
                        'total_points', COALESCE(sum(CAST(pts AS DOUBLE)), 0),
                        'teams', list_sort(list_distinct(list(team_id)))) AS VARCHAR) AS properties
FROM d GROUP BY player_id
