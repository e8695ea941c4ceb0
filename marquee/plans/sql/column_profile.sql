-- The rows, nulls and longest text of every column of the content tables.
WITH columns AS (
    SELECT table_name, column_name, ordinal_position::INTEGER AS ordinal, data_type
    FROM information_schema.columns
    WHERE table_name IN ('tracked_country_list', 'genre_type', 'now_playing', 'movie', 'genre',
                         'production_company', 'movie_cast', 'crew', 'reviews')
),
stored (table_name, content) AS (
    SELECT 'tracked_country_list', to_json(t) FROM tracked_country_list t
    UNION ALL SELECT 'genre_type', to_json(t) FROM genre_type t
    UNION ALL SELECT 'now_playing', to_json(t) FROM now_playing t
    UNION ALL SELECT 'movie', to_json(t) FROM movie t
    UNION ALL SELECT 'genre', to_json(t) FROM genre t
    UNION ALL SELECT 'production_company', to_json(t) FROM production_company t
    UNION ALL SELECT 'movie_cast', to_json(t) FROM movie_cast t
    UNION ALL SELECT 'crew', to_json(t) FROM crew t
    UNION ALL SELECT 'reviews', to_json(t) FROM reviews t
)
SELECT table_name, column_name, ordinal, count(content) AS row_count,
       count(content) - count(content ->> column_name) AS null_count,
       (max(length(content ->> column_name)) FILTER (data_type = 'VARCHAR'))::INTEGER AS max_length
FROM columns LEFT JOIN stored USING (table_name)
GROUP BY ALL
