-- uses: showings
SELECT author, country_code, now_playing_date, count(DISTINCT review_id) AS count_country_reviews
FROM showings JOIN reviews USING (movie_id)
GROUP BY ALL
ORDER BY count_country_reviews DESC, country_code
