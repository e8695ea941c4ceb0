SELECT movie_id, movie_id IN (SELECT movie_id FROM movie) AS is_stored, title,
       (SELECT count(*) FROM now_playing WHERE movie_id = m.movie_id) AS snapshot_rows,
       (SELECT count(*) FROM genre WHERE movie_id = m.movie_id) AS genre_rows,
       (SELECT count(*) FROM production_company WHERE movie_id = m.movie_id) AS company_rows,
       (SELECT count(*) FROM movie_cast WHERE movie_id = m.movie_id) AS cast_rows,
       (SELECT count(*) FROM crew WHERE movie_id = m.movie_id) AS crew_rows,
       (SELECT count(*) FROM reviews WHERE movie_id = m.movie_id) AS review_rows,
       (SELECT coalesce(sum(length(review_text)), 0)::BIGINT FROM reviews
        WHERE movie_id = m.movie_id) AS review_chars
FROM (SELECT movie_id FROM movie UNION SELECT movie_id FROM now_playing) m
LEFT JOIN movie USING (movie_id)
