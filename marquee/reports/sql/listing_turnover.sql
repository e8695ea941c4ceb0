WITH listings AS (
    SELECT country_id, now_playing_date, count(*) AS listed,
           lag(now_playing_date) OVER country AS previous_date,
           lag(count(*), 1, 0) OVER country AS listed_before
    FROM now_playing
    GROUP BY country_id, now_playing_date
    WINDOW country AS (PARTITION BY country_id ORDER BY now_playing_date)
)
SELECT l.country_id, l.now_playing_date, previous_date, listed - count(earlier.movie_id) AS arrived,
       count(earlier.movie_id) AS stayed, listed_before - count(earlier.movie_id) AS departed
FROM listings l
JOIN now_playing today USING (country_id, now_playing_date)
LEFT JOIN now_playing earlier
  ON earlier.movie_id = today.movie_id AND earlier.country_id = l.country_id
 AND earlier.now_playing_date = previous_date
GROUP BY l.country_id, l.now_playing_date, previous_date, listed, listed_before
