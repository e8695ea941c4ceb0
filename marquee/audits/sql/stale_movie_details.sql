-- uses: movie_entries
SELECT *
FROM (
    SELECT movie_id,
           unnest(['title', 'overview', 'budget', 'homepage', 'imdb_id', 'status', 'tagline'])
               AS column_name,
           unnest([s.title, s.overview, s.budget::VARCHAR, s.homepage, s.imdb_id, s.status,
                   s.tagline]) AS stored_value,
           unnest([l.title, l.overview, l.budget::VARCHAR, l.homepage, l.imdb_id, l.status,
                   l.tagline]) AS landed_value
    FROM movie s JOIN movie_entries l USING (movie_id)
    WHERE is_latest_of_movie
)
WHERE stored_value IS DISTINCT FROM landed_value
