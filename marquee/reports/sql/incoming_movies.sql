-- uses: movie_entries
SELECT movie_id, title, overview, adult, budget, homepage, imdb_id, status, release_date, tagline,
       video
FROM movie_entries
WHERE is_answer AND fault IS NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY precedence) = 1
