SELECT m.match_id, m.mapid, m.map_name, m.playlist_id, m.completion_date, d.player_gamertag,
       d.player_total_kills, d.player_total_deaths, a.medal_id, a.classification, a.count
FROM match_details d
JOIN matches m ON d.match_id = m.match_id
JOIN medal_awards a ON a.match_id = d.match_id AND a.player_gamertag = d.player_gamertag
