WITH latest AS (
    SELECT * FROM now_playing
    WHERE vote_count IS NOT NULL AND vote_average IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY now_playing_date DESC, country_id) = 1
)
SELECT genre_id,
       row_number() OVER (PARTITION BY genre_id
                          ORDER BY vote_average DESC, vote_count DESC, movie_id)::INTEGER AS place,
       genre_name, movie_id, title, vote_average, vote_count
FROM latest JOIN movie USING (movie_id) JOIN genre USING (movie_id) JOIN genre_type USING (genre_id)
WHERE vote_count >= 10
QUALIFY place <= 10
