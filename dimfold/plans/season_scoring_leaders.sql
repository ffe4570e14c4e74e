SELECT season, CAST(rank AS INTEGER) AS rank, player_name, pts, gp
FROM (SELECT *, row_number() OVER (PARTITION BY season ORDER BY pts DESC, player_name ASC) AS rank
      FROM player_seasons WHERE pts IS NOT NULL)
WHERE rank <= 3
