-- Every player appears in the last snapshot, so its flattened history is the season table itself.
SELECT player_name, season, pts, ast, reb, weight FROM player_seasons
