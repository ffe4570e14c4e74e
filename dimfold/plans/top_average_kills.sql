WITH d AS (SELECT DISTINCT * FROM match_details),
     per_match AS (SELECT player_gamertag, match_id, sum(player_total_kills) AS kills FROM d GROUP BY 1, 2),
     per_player AS (SELECT player_gamertag, avg(CAST(kills AS DOUBLE)) AS avg_kills_per_match, count(*) AS num_matches
                    FROM per_match GROUP BY 1)
SELECT * FROM per_player WHERE avg_kills_per_match = (SELECT max(avg_kills_per_match) FROM per_player)
