-- The cast table with the missing movies' cast added.
-- uses: cast_entries, missing_movies
SELECT * FROM movie_cast
UNION ALL
SELECT movie_id, cast_id, person_id, credit_id, gender, name, cast_order, character_name
FROM cast_entries
SEMI JOIN missing_movies USING (movie_id)
ANTI JOIN movie_cast USING (movie_id, cast_id)
WHERE is_latest_of_movie AND fault IS NULL
QUALIFY row_number() OVER (PARTITION BY movie_id, cast_id ORDER BY entry_no) = 1
