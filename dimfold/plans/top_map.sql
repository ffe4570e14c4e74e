WITH p AS (SELECT mapid, max(map_name) AS map_name, count(DISTINCT match_id) AS num_matches FROM matches GROUP BY 1)
SELECT * FROM p WHERE num_matches = (SELECT max(num_matches) FROM p)
