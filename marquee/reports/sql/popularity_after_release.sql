SELECT m.movie_id, days_after, now_playing_date AS observed_on, popularity
FROM (SELECT *, unnest([7, 14, 28]) AS days_after FROM movie WHERE release_date IS NOT NULL) m
LEFT JOIN (SELECT * FROM now_playing WHERE popularity IS NOT NULL) s
  ON s.movie_id = m.movie_id AND now_playing_date <= release_date + days_after
QUALIFY row_number() OVER (PARTITION BY m.movie_id, days_after
                           ORDER BY now_playing_date DESC, popularity DESC) = 1
