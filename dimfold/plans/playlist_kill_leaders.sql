-- Top three players by kills in each playlist.
WITH d AS (SELECT DISTINCT * FROM match_details),
     per AS (SELECT m.playlist_id, d.player_gamertag, CAST(sum(d.player_total_kills) AS BIGINT) AS total_kills
             FROM d JOIN matches m ON d.match_id = m.match_id GROUP BY 1, 2)
SELECT playlist_id, CAST(rank AS INTEGER) AS rank, player_gamertag, total_kills
FROM (SELECT *, row_number() OVER (PARTITION BY playlist_id ORDER BY total_kills DESC, player_gamertag) AS rank FROM per)
WHERE rank <= 3
