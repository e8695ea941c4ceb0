SELECT 'now_playing' AS table_name, count(*) AS rows, count(DISTINCT movie_id) AS movies
FROM now_playing
UNION ALL SELECT 'genre', count(*), count(DISTINCT movie_id) FROM genre
UNION ALL SELECT 'movie', count(*), count(DISTINCT movie_id) FROM movie
UNION ALL SELECT 'production_company', count(*), count(DISTINCT movie_id) FROM production_company
UNION ALL SELECT 'movie_cast', count(*), count(DISTINCT movie_id) FROM movie_cast
UNION ALL SELECT 'crew', count(*), count(DISTINCT movie_id) FROM crew
UNION ALL SELECT 'reviews', count(*), count(DISTINCT movie_id) FROM reviews
ORDER BY table_name
