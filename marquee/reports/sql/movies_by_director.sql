SELECT title, department, job, name
FROM movie JOIN crew USING (movie_id)
WHERE department = 'Directing' AND job = 'Director' AND name LIKE '%Velmoro'
