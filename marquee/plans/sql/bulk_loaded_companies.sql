-- uses: last_fitting_records
SELECT *, NOT EXISTS (FROM production_company s
                      WHERE s.movie_id = r.movie_id AND s.company_id = r.company_id) AS inserted
FROM (SELECT movie_id, fields[2]::BIGINT AS company_id, fields[3] AS name,
             fields[4] AS origin_country
      FROM last_fitting_records
      WHERE target_table = 'production_company') r
