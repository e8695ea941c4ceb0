-- The exact number of authors who have reviewed the movies playing per country and day.
-- uses: showings
SELECT country_code, now_playing_date, count(DISTINCT author) AS authors
FROM showings JOIN reviews USING (movie_id)
WHERE author IS NOT NULL
GROUP BY ALL
