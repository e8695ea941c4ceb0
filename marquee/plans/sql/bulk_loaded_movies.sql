-- uses: last_fitting_records
SELECT movie_id, fields[2] AS title, fields[3] AS overview, fields[4]::BOOLEAN AS adult,
       fields[5]::BIGINT AS budget, fields[6] AS homepage, fields[7] AS imdb_id,
       fields[8] AS status, fields[9]::DATE AS release_date, fields[10] AS tagline,
       fields[11]::BOOLEAN AS video, movie_id NOT IN (SELECT movie_id FROM movie) AS inserted
FROM last_fitting_records
WHERE target_table = 'movie'
