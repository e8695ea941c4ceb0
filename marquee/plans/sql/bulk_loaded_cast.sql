-- uses: last_fitting_records
SELECT *, NOT EXISTS (FROM movie_cast s
                      WHERE s.movie_id = r.movie_id AND s.cast_id = r.cast_id) AS inserted
FROM (SELECT movie_id, fields[2]::BIGINT AS cast_id, fields[3]::BIGINT AS person_id,
             fields[4] AS credit_id, fields[5]::INTEGER AS gender, fields[6] AS name,
             fields[7]::INTEGER AS cast_order, fields[8] AS character_name
      FROM last_fitting_records
      WHERE target_table = 'movie_cast') r
