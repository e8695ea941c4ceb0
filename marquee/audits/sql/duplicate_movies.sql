SELECT movie_id, imdb_id, first(movie_id) OVER copies AS keep_movie_id,
       count(*) OVER (PARTITION BY imdb_id) AS group_size,
       title IS NOT DISTINCT FROM first(title) OVER copies AS same_title
FROM movie
WHERE imdb_id NOT IN ('', 'None')
WINDOW copies AS (PARTITION BY imdb_id ORDER BY movie_id)
QUALIFY group_size > 1
