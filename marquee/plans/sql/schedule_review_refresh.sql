SELECT movie_id, max(now_playing_date) AS last_played,
       row_number() OVER (ORDER BY last_played DESC NULLS LAST, movie_id) AS slot,
       TIMESTAMPTZ '2019-06-30 00:00:00+00' + to_milliseconds(250 * (slot - 1)) AS due_at
FROM movie LEFT JOIN now_playing USING (movie_id)
GROUP BY movie_id
