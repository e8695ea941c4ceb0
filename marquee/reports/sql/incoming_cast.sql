-- uses: cast_entries
SELECT movie_id, cast_id, person_id, credit_id, gender, name, cast_order, character_name
FROM cast_entries
WHERE is_answer AND fault IS NULL
QUALIFY row_number() OVER (PARTITION BY movie_id, cast_id ORDER BY precedence, entry_no) = 1
