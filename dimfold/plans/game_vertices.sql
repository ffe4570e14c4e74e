WITH g AS (SELECT DISTINCT * FROM games)
SELECT game_id AS identifier, 'game' AS type,
       CAST(json_object('pts_home', pts_home, 'pts_away', pts_away,
                        'winning_team', CASE WHEN home_team_wins = 1 THEN home_team_id
                                             WHEN home_team_wins = 0 THEN visitor_team_id END,
                        'season', season) AS VARCHAR) AS properties
FROM g
