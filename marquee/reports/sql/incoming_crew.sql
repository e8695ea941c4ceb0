-- uses: crew_entries
SELECT movie_id, credit_id, person_id, gender, department, job, name
FROM crew_entries
WHERE is_answer AND fault IS NULL
QUALIFY row_number() OVER (PARTITION BY movie_id, credit_id ORDER BY precedence, entry_no) = 1
