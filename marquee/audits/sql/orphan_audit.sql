WITH ids (child_table, column_name, id) AS (
    SELECT 'now_playing', 'movie_id', movie_id FROM now_playing
    UNION ALL SELECT 'genre', 'movie_id', movie_id FROM genre
    UNION ALL SELECT 'production_company', 'movie_id', movie_id FROM production_company
    UNION ALL SELECT 'movie_cast', 'movie_id', movie_id FROM movie_cast
    UNION ALL SELECT 'crew', 'movie_id', movie_id FROM crew
    UNION ALL SELECT 'reviews', 'movie_id', movie_id FROM reviews
    UNION ALL SELECT 'now_playing', 'country_id', country_id FROM now_playing
    UNION ALL SELECT 'genre', 'genre_id', genre_id FROM genre
),
parents (column_name, id, is_found) AS (
    SELECT 'movie_id', movie_id, TRUE FROM movie
    UNION ALL SELECT 'country_id', country_id, TRUE FROM tracked_country_list
    UNION ALL SELECT 'genre_id', genre_id, TRUE FROM genre_type
),
links (child_table, column_name) AS (
    VALUES ('now_playing', 'movie_id'), ('genre', 'movie_id'), ('production_company', 'movie_id'),
           ('movie_cast', 'movie_id'), ('crew', 'movie_id'), ('reviews', 'movie_id'),
           ('now_playing', 'country_id'), ('genre', 'genre_id')
)
SELECT child_table, column_name, count(id) AS child_rows,
       count(id) FILTER (is_found IS NULL) AS orphan_rows,
       count(DISTINCT id) FILTER (is_found IS NULL) AS orphan_ids
FROM links
LEFT JOIN (FROM ids LEFT JOIN parents USING (column_name, id)) USING (child_table, column_name)
GROUP BY ALL
