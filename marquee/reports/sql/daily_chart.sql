-- uses: showings
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY country_id, now_playing_date
                                 ORDER BY popularity DESC, movie_id)::INTEGER AS place
    FROM showings
    WHERE popularity IS NOT NULL
)
SELECT today.country_id, today.now_playing_date, today.place, today.country_code, today.movie_id,
       today.title, today.popularity, earlier.place AS previous_place
FROM placed today
LEFT JOIN placed earlier
  ON earlier.movie_id = today.movie_id AND earlier.country_id = today.country_id
 AND earlier.now_playing_date = today.now_playing_date - 1
WHERE today.place <= 10
