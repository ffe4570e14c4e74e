-- Ten most requested URLs per host.
SELECT host, CAST(rank AS INTEGER) AS rank, url, hits
FROM (SELECT host, url, count(*) AS hits,
             row_number() OVER (PARTITION BY host ORDER BY count(*) DESC, url ASC) AS rank
      FROM web_events WHERE url IS NOT NULL GROUP BY host, url)
WHERE rank <= 10
