-- uses: listed_genres, latest_genre_names
SELECT country_code, fetch_date AS now_playing_date, genre_name,
       count(DISTINCT movie_id) AS movie_count
FROM listed_genres JOIN latest_genre_names USING (genre_id)
GROUP BY ALL
