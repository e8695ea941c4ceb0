-- uses: judged_records
WITH records AS (FROM judged_records WHERE target_table = 'now_playing'),
accepted AS (
    SELECT file_id FROM records
    GROUP BY file_id
    HAVING count(DISTINCT movie_id) FILTER (fits AND country_id IS NOT NULL) = count(*)
),
winners AS MATERIALIZED (
    FROM records SEMI JOIN accepted USING (file_id)
    QUALIFY record_id = max(record_id) OVER (PARTITION BY movie_id, country_id, load_date)
)
SELECT movie_id, country_id, load_date AS now_playing_date, fields[2]::DOUBLE AS vote_count,
       fields[3]::DOUBLE AS vote_average, fields[4]::DOUBLE AS popularity,
       EXISTS (FROM now_playing s
               WHERE s.movie_id = w.movie_id AND s.country_id = w.country_id
                 AND s.now_playing_date = w.load_date) AS replaced
FROM winners w
