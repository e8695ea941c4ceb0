WITH daily AS (
    SELECT movie_id, now_playing_date, avg(popularity) AS popularity
    FROM now_playing
    WHERE popularity IS NOT NULL
    GROUP BY ALL
)
SELECT d.movie_id, d.now_playing_date, d.popularity, avg(e.popularity) AS average_7d,
       d.popularity / nullif(any_value(w.popularity), 0) AS week_ratio
FROM daily d
JOIN daily e ON e.movie_id = d.movie_id AND d.now_playing_date - e.now_playing_date BETWEEN 0 AND 6
LEFT JOIN daily w ON w.movie_id = d.movie_id AND w.now_playing_date = d.now_playing_date - 7
GROUP BY d.movie_id, d.now_playing_date, d.popularity
