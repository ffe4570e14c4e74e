-- One row per declared rule with its violation counts.
WITH k_teams AS (SELECT count(*) AS n FROM teams GROUP BY team_id),
     k_games AS (SELECT count(*) AS n FROM games GROUP BY game_id),
     k_details AS (SELECT count(*) AS n FROM game_details GROUP BY game_id, team_id, player_id),
     k_devices AS (SELECT count(*) AS n FROM devices GROUP BY device_id),
     k_seasons AS (SELECT count(*) AS n FROM player_seasons GROUP BY player_name, season),
     k_ips AS (SELECT count(*) AS n FROM ip_locations GROUP BY ip)
SELECT 'teams' AS table_name, 'key' AS rule, 'team_id' AS columns, count(*) FILTER (WHERE n > 1) AS violating_keys,
       CAST(COALESCE(sum(n - 1), 0) AS BIGINT) AS violating_rows FROM k_teams
UNION ALL SELECT 'games', 'key', 'game_id', count(*) FILTER (WHERE n > 1), CAST(COALESCE(sum(n - 1), 0) AS BIGINT) FROM k_games
UNION ALL SELECT 'game_details', 'key', 'game_id,team_id,player_id', count(*) FILTER (WHERE n > 1), CAST(COALESCE(sum(n - 1), 0) AS BIGINT) FROM k_details
UNION ALL SELECT 'devices', 'key', 'device_id', count(*) FILTER (WHERE n > 1), CAST(COALESCE(sum(n - 1), 0) AS BIGINT) FROM k_devices
UNION ALL SELECT 'player_seasons', 'key', 'player_name,season', count(*) FILTER (WHERE n > 1), CAST(COALESCE(sum(n - 1), 0) AS BIGINT) FROM k_seasons
UNION ALL SELECT 'ip_locations', 'key', 'ip', count(*) FILTER (WHERE n > 1), CAST(COALESCE(sum(n - 1), 0) AS BIGINT) FROM k_ips
UNION ALL SELECT 'player_seasons', 'not_null', 'player_name', NULL, count(*) FILTER (WHERE player_name IS NULL) FROM player_seasons
UNION ALL SELECT 'player_seasons', 'not_null', 'season', NULL, count(*) FILTER (WHERE season IS NULL) FROM player_seasons
UNION ALL SELECT 'games', 'not_null', 'game_id', NULL, count(*) FILTER (WHERE game_id IS NULL) FROM games
UNION ALL SELECT 'game_details', 'domain', 'start_position', NULL,
                 count(*) FILTER (WHERE start_position IS NOT NULL AND start_position NOT IN ('F', 'C', 'G')) FROM game_details
UNION ALL SELECT 'games', 'domain', 'game_status_text', NULL,
                 count(*) FILTER (WHERE game_status_text IS NOT NULL AND game_status_text NOT IN ('Final', 'PPD')) FROM games
