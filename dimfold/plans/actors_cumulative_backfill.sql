-- Every actor snapshot: a year calendar per actor joined to all credits so far.
WITH last_year AS (SELECT max(year) AS e FROM actor_films),
     firsts AS (SELECT actorid, min(actor) AS actor, min(year) AS first_y FROM actor_films GROUP BY actorid),
     spine AS (SELECT actorid, actor, unnest(range(first_y, (SELECT e FROM last_year) + 1)) AS year FROM firsts),
     hist AS (
       SELECT s.actorid, s.actor, s.year,
              list(struct_pack(film := f.film, votes := f.votes, rating := f.rating, filmid := f.filmid)
                   ORDER BY f.year, f.filmid) AS films,
              max(f.year) AS last_y
       FROM spine s JOIN actor_films f ON f.actorid = s.actorid AND f.year <= s.year
       GROUP BY s.actorid, s.actor, s.year),
     year_avg AS (SELECT actorid, year, avg(CAST(rating AS DOUBLE)) AS avg_rating FROM actor_films GROUP BY actorid, year),
     snaps AS (
       SELECT h.actorid, h.actor, h.films,
              CASE WHEN y.avg_rating > 8 THEN 'star' WHEN y.avg_rating > 7 THEN 'good' WHEN y.avg_rating > 6 THEN 'average'
                   ELSE 'bad' END AS quality_class,
              h.last_y = h.year AS is_active,
              CAST(h.year AS INTEGER) AS year
       FROM hist h JOIN year_avg y ON y.actorid = h.actorid AND y.year = h.last_y)
SELECT * FROM snaps
