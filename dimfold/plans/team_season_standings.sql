-- Each decided game counts once for each side.
WITH g AS (SELECT DISTINCT * FROM games WHERE home_team_wins IS NOT NULL),
     tg AS (SELECT game_id, game_date_est, season, home_team_id AS team_id, home_team_wins = 1 AS won,
                   pts_home AS pf, pts_away AS pa FROM g
            UNION ALL
            SELECT game_id, game_date_est, season, visitor_team_id, home_team_wins = 0, pts_away, pts_home FROM g)
, t AS (SELECT team_id, min(abbreviation) AS abbreviation, min(city) AS city FROM teams GROUP BY team_id)
SELECT tg.team_id, CAST(tg.season AS INTEGER) AS season, t.abbreviation, t.city, count(*) AS games,
       count(*) FILTER (WHERE won) AS wins, count(*) FILTER (WHERE NOT won) AS losses,
       sum(CAST(pf AS DOUBLE)) AS points_for, sum(CAST(pa AS DOUBLE)) AS points_against,
       CAST(count(*) FILTER (WHERE won) AS DOUBLE) / count(*) AS win_pct
FROM tg LEFT JOIN t ON t.team_id = tg.team_id
GROUP BY tg.team_id, tg.season, t.abbreviation, t.city
