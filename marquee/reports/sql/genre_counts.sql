-- uses: showings
SELECT country_code, now_playing_date, genre_name, count(DISTINCT movie_id) AS movie_count
FROM showings JOIN genre USING (movie_id) JOIN genre_type USING (genre_id)
WHERE country_code = 'GB' AND now_playing_date = DATE '2019-06-06'
GROUP BY ALL
ORDER BY movie_count DESC
