WITH d AS (SELECT DISTINCT * FROM match_details)
SELECT player_gamertag, count(DISTINCT match_id) AS num_matches,
       count(DISTINCT CASE WHEN did_win = 1 THEN match_id END) AS wins,
       CAST(sum(player_total_kills) AS BIGINT) AS total_kills, CAST(sum(player_total_deaths) AS BIGINT) AS total_deaths,
       CAST(sum(player_total_assists) AS BIGINT) AS total_assists,
       CASE WHEN sum(player_total_deaths) <> 0 THEN CAST(sum(player_total_kills) AS DOUBLE) / sum(player_total_deaths) END AS kd_ratio
FROM d GROUP BY player_gamertag
