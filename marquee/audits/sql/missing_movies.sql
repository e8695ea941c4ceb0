SELECT movie_id, min(now_playing_date) AS first_seen, max(now_playing_date) AS last_seen
FROM now_playing ANTI JOIN movie USING (movie_id)
GROUP BY movie_id
