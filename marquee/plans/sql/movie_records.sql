-- The record that the export writes for each movie.
WITH texts AS (
    SELECT movie_id,
           [movie_id::VARCHAR, title, overview,
            CASE WHEN adult THEN 'True' WHEN NOT adult THEN 'False' END, budget::VARCHAR, homepage,
            imdb_id, status, release_date::VARCHAR, tagline,
            CASE WHEN video THEN 'True' WHEN NOT video THEN 'False' END] AS fields
    FROM movie
)
SELECT movie_id,
       array_to_string(
           [CASE WHEN f IS NULL THEN '\N'
                 WHEN f = '\N' OR regexp_matches(f, '[~"\r\n]')
                     THEN '"' || replace(f, '"', '""') || '"'
                 ELSE f END FOR f IN fields], '~') AS record_text
FROM texts
