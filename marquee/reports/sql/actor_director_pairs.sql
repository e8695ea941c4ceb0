-- uses: directed_movies
SELECT a.person_id AS actor_id, d.person_id AS director_id, count(DISTINCT movie_id) AS movie_count,
       min(release_date) AS first_release, max(release_date) AS last_release
FROM movie_cast a JOIN directed_movies d USING (movie_id)
WHERE a.person_id <> d.person_id
GROUP BY ALL
HAVING movie_count >= 2
