SELECT actorid, CAST(year AS INTEGER) AS year, count(*) AS num_films, avg(CAST(rating AS DOUBLE)) AS avg_rating,
       CAST(sum(votes) AS BIGINT) AS total_votes,
       CASE WHEN avg(CAST(rating AS DOUBLE)) > 8 THEN 'star' WHEN avg(CAST(rating AS DOUBLE)) > 7 THEN 'good'
            WHEN avg(CAST(rating AS DOUBLE)) > 6 THEN 'average' ELSE 'bad' END AS quality_class,
       list(struct_pack(film := film, votes := votes, rating := rating, filmid := filmid) ORDER BY filmid) AS films
FROM actor_films
GROUP BY actorid, year
