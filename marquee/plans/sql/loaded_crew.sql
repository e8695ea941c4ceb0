-- The crew table with the missing movies' crew added.
-- uses: crew_entries, missing_movies
SELECT * FROM crew
UNION ALL
SELECT movie_id, credit_id, person_id, gender, department, job, name
FROM crew_entries
SEMI JOIN missing_movies USING (movie_id)
ANTI JOIN crew USING (movie_id, credit_id)
WHERE is_latest_of_movie AND fault IS NULL
QUALIFY row_number() OVER (PARTITION BY movie_id, credit_id ORDER BY entry_no) = 1
