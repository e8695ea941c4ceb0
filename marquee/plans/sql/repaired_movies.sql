-- The movie table with the text None turned back into null.
SELECT * REPLACE (nullif(overview, 'None') AS overview, nullif(homepage, 'None') AS homepage,
                  nullif(imdb_id, 'None') AS imdb_id, nullif(status, 'None') AS status,
                  nullif(tagline, 'None') AS tagline),
       len([v FOR v IN [m.overview, m.homepage, m.imdb_id, m.status, m.tagline] IF v = 'None'])
           ::INTEGER AS repaired
FROM movie m
