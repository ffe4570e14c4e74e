-- Longest run of consecutive wins per team and season (gaps and islands).
WITH g AS (SELECT DISTINCT * FROM games WHERE home_team_wins IS NOT NULL),
     tg AS (SELECT game_id, game_date_est, season, home_team_id AS team_id, home_team_wins = 1 AS won FROM g
            UNION ALL
            SELECT game_id, game_date_est, season, visitor_team_id, home_team_wins = 0 FROM g),
     runs AS (SELECT team_id, season, won,
                     sum(CASE WHEN won THEN 0 ELSE 1 END) OVER (PARTITION BY team_id, season
                         ORDER BY game_date_est, game_id ROWS UNBOUNDED PRECEDING) AS run
              FROM tg)
SELECT team_id, CAST(season AS INTEGER) AS season, CAST(max(n) AS BIGINT) AS longest_win_streak
FROM (SELECT team_id, season, run, count(*) FILTER (WHERE won) AS n FROM runs GROUP BY team_id, season, run)
GROUP BY team_id, season
