SELECT CAST(m.completion_date AS DATE) AS match_date, d.player_gamertag, count(DISTINCT d.match_id) AS num_matches,
       CAST(sum(d.player_total_kills) AS BIGINT) AS total_kills, CAST(sum(d.player_total_deaths) AS BIGINT) AS total_deaths
FROM (SELECT DISTINCT * FROM match_details) d JOIN matches m USING (match_id)
WHERE m.completion_date IS NOT NULL
GROUP BY ALL
