-- The movie table with the missing movies added.
-- uses: movie_entries, missing_movies
SELECT * FROM movie
UNION ALL
SELECT movie_id, title, overview, adult, budget, homepage, imdb_id, status, release_date, tagline,
       video
FROM movie_entries SEMI JOIN missing_movies USING (movie_id)
WHERE is_latest_of_movie AND fault IS NULL
