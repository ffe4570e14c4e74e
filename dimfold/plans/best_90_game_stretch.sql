-- Every window of 90 consecutive games per team.
WITH g AS (SELECT DISTINCT * FROM games WHERE home_team_wins IS NOT NULL),
     tg AS (SELECT game_id, game_date_est, season, home_team_id AS team_id, home_team_wins = 1 AS won,
                   pts_home AS pf, pts_away AS pa FROM g
            UNION ALL
            SELECT game_id, game_date_est, season, visitor_team_id, home_team_wins = 0, pts_away, pts_home FROM g)
SELECT team_id, CAST(max(w) AS BIGINT) AS max_wins_in_90
FROM (SELECT team_id, sum(CAST(won AS INTEGER)) OVER (PARTITION BY team_id ORDER BY game_date_est, game_id
                                                      ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS w FROM tg)
GROUP BY team_id
