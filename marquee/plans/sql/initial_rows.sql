-- The rows of a warehouse that is set up on 2019-06-29.
-- uses: latest_genre_names
WITH countries (id, label) AS (VALUES (1, 'AU'), (2, 'CA'), (3, 'GB'), (4, 'IE'), (5, 'US'))
SELECT 'tracked_country_list' AS table_name, id, label, DATE '2019-06-29' AS tracked_since
FROM countries
UNION ALL SELECT 'full_country_list', id, label, NULL FROM countries
UNION ALL SELECT 'current_language', NULL, 'en-US', DATE '2019-06-29'
UNION ALL SELECT 'genre_type', genre_id, genre_name, NULL FROM latest_genre_names
