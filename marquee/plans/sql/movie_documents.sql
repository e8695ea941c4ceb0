SELECT movie_id, title,
       ARRAY(SELECT genre_id FROM genre WHERE movie_id = m.movie_id ORDER BY genre_id) AS genre_ids,
       ARRAY(SELECT company_id FROM production_company WHERE movie_id = m.movie_id
             ORDER BY company_id) AS company_ids,
       ARRAY(SELECT name FROM movie_cast WHERE movie_id = m.movie_id AND name IS NOT NULL
             ORDER BY cast_order NULLS LAST, cast_id) AS cast_names,
       list_sort(list_distinct(ARRAY(
           SELECT name FROM crew
           WHERE movie_id = m.movie_id AND department = 'Directing' AND job = 'Director'
       ))) AS director_names,
       (SELECT count(*) FROM reviews WHERE movie_id = m.movie_id) AS review_count
FROM movie m
