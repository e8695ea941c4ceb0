WITH numbered AS (
    SELECT *,
           dense_rank() OVER (PARTITION BY country_id ORDER BY now_playing_date)
           - row_number() OVER (PARTITION BY country_id, movie_id ORDER BY now_playing_date) AS run,
           max(now_playing_date) OVER (PARTITION BY country_id) AS last_loaded
    FROM now_playing
)
SELECT movie_id, country_id, min(now_playing_date) AS first_date,
       max(now_playing_date) AS last_date, count(*) AS days_listed,
       max(popularity) AS peak_popularity, last_date = max(last_loaded) AS still_playing
FROM numbered
GROUP BY movie_id, country_id, run
