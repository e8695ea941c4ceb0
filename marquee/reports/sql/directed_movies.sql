-- The stored movies of each director.
SELECT DISTINCT person_id, movie_id, budget, release_date
FROM crew JOIN movie USING (movie_id)
WHERE department = 'Directing' AND job = 'Director' AND person_id IS NOT NULL
