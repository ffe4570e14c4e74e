SELECT 'web_events' AS table_name, 'device_id' AS columns, 'devices' AS parent_table, count(*) FILTER (device_id IS NULL) AS null_rows,
       count(*) FILTER (device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM devices)) AS orphan_rows,
       count(DISTINCT device_id) FILTER (device_id NOT IN (SELECT device_id FROM devices)) AS orphan_keys
FROM web_events
UNION ALL
SELECT 'request_log' AS table_name, 'ip' AS columns, 'ip_locations' AS parent_table, count(*) FILTER (ip IS NULL) AS null_rows,
       count(*) FILTER (ip IS NOT NULL AND ip NOT IN (SELECT ip FROM ip_locations)) AS orphan_rows,
       count(DISTINCT ip) FILTER (ip NOT IN (SELECT ip FROM ip_locations)) AS orphan_keys
FROM request_log
UNION ALL
SELECT 'games' AS table_name, 'home_team_id' AS columns, 'teams' AS parent_table, count(*) FILTER (home_team_id IS NULL) AS null_rows,
       count(*) FILTER (home_team_id IS NOT NULL AND home_team_id NOT IN (SELECT team_id FROM teams)) AS orphan_rows,
       count(DISTINCT home_team_id) FILTER (home_team_id NOT IN (SELECT team_id FROM teams)) AS orphan_keys
FROM games
UNION ALL
SELECT 'games' AS table_name, 'visitor_team_id' AS columns, 'teams' AS parent_table, count(*) FILTER (visitor_team_id IS NULL) AS null_rows,
       count(*) FILTER (visitor_team_id IS NOT NULL AND visitor_team_id NOT IN (SELECT team_id FROM teams)) AS orphan_rows,
       count(DISTINCT visitor_team_id) FILTER (visitor_team_id NOT IN (SELECT team_id FROM teams)) AS orphan_keys
FROM games
UNION ALL
SELECT 'game_details' AS table_name, 'game_id' AS columns, 'games' AS parent_table, count(*) FILTER (game_id IS NULL) AS null_rows,
       count(*) FILTER (game_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM games)) AS orphan_rows,
       count(DISTINCT game_id) FILTER (game_id NOT IN (SELECT game_id FROM games)) AS orphan_keys
FROM game_details
UNION ALL
SELECT 'match_details' AS table_name, 'match_id' AS columns, 'matches' AS parent_table, count(*) FILTER (match_id IS NULL) AS null_rows,
       count(*) FILTER (match_id IS NOT NULL AND match_id NOT IN (SELECT match_id FROM matches)) AS orphan_rows,
       count(DISTINCT match_id) FILTER (match_id NOT IN (SELECT match_id FROM matches)) AS orphan_keys
FROM match_details
UNION ALL
SELECT 'medal_awards', 'match_id,player_gamertag', 'match_details', count(*) FILTER (match_id IS NULL OR player_gamertag IS NULL),
       count(*) FILTER (match_id IS NOT NULL AND player_gamertag IS NOT NULL AND NOT known),
       count(DISTINCT (match_id, player_gamertag)) FILTER (match_id IS NOT NULL AND player_gamertag IS NOT NULL AND NOT known)
FROM (SELECT *, EXISTS (SELECT 1 FROM match_details d WHERE d.match_id = a.match_id AND d.player_gamertag = a.player_gamertag) AS known FROM medal_awards a)
