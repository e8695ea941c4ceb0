WITH checked (table_name, key, required, texts, widths) AS (
    SELECT 'tracked_country_list', [country_id::VARCHAR], [country_code], [country_code], [2]
    FROM tracked_country_list
    UNION ALL
    SELECT 'genre_type', [genre_id::VARCHAR], [], [genre_name], [50] FROM genre_type
    UNION ALL
    SELECT 'now_playing', [movie_id::VARCHAR, country_id::VARCHAR, now_playing_date::VARCHAR],
           [], [], []
    FROM now_playing
    UNION ALL
    SELECT 'genre', [movie_id::VARCHAR, genre_id::VARCHAR], [], [], [] FROM genre
    UNION ALL
    SELECT 'movie', [movie_id::VARCHAR], [], [title, overview, homepage, imdb_id, status, tagline],
           [200, 1000, 200, 50, 30, 300]
    FROM movie
    UNION ALL
    SELECT 'production_company', [movie_id::VARCHAR, company_id::VARCHAR], [],
           [name, origin_country], [100, 2]
    FROM production_company
    UNION ALL
    SELECT 'movie_cast', [movie_id::VARCHAR, cast_id::VARCHAR], [],
           [credit_id, name, character_name], [25, 50, 50]
    FROM movie_cast
    UNION ALL
    SELECT 'crew', [movie_id::VARCHAR, credit_id], [], [credit_id, department, job, name],
           [25, 50, 50, 50]
    FROM crew
    UNION ALL
    SELECT 'reviews', [movie_id::VARCHAR, review_id], [], [review_id, author, url], [25, 50, 75]
    FROM reviews
)
SELECT table_name, count(key) AS row_count, count(key) - count(DISTINCT key) AS repeated_key,
       count(*) FILTER (list_count(key || required) < len(key || required)) AS null_required,
       count(*) FILTER (list_bool_or([length(rtrim(t, ' ')) > widths[n] FOR t, n IN texts]))
           AS too_wide
FROM (SELECT unnest(['tracked_country_list', 'genre_type', 'now_playing', 'genre', 'movie',
                     'production_company', 'movie_cast', 'crew', 'reviews']) AS table_name)
LEFT JOIN checked USING (table_name)
GROUP BY table_name
