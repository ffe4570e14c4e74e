WITH p AS (SELECT m.mapid, max(m.map_name) AS map_name, CAST(sum(a.count) AS BIGINT) AS total_medals
           FROM medal_awards a JOIN matches m ON a.match_id = m.match_id
           WHERE a.classification = 'KillingSpree' GROUP BY m.mapid)
SELECT * FROM p WHERE total_medals = (SELECT max(total_medals) FROM p)
