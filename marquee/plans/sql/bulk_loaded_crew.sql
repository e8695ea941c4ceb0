-- uses: last_fitting_records
SELECT *, NOT EXISTS (FROM crew s
                      WHERE s.movie_id = r.movie_id AND s.credit_id = r.credit_id) AS inserted
FROM (SELECT movie_id, fields[2] AS credit_id, fields[3]::BIGINT AS person_id,
             fields[4]::INTEGER AS gender, fields[5] AS department, fields[6] AS job,
             fields[7] AS name
      FROM last_fitting_records
      WHERE target_table = 'crew') r
