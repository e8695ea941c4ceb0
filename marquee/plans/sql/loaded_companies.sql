-- The company table with the missing movies' companies added.
-- uses: company_entries, missing_movies
SELECT * FROM production_company
UNION ALL
SELECT movie_id, company_id, name, origin_country
FROM company_entries
SEMI JOIN missing_movies USING (movie_id)
ANTI JOIN production_company USING (movie_id, company_id)
WHERE is_latest_of_movie AND fault IS NULL
QUALIFY row_number() OVER (PARTITION BY movie_id, company_id ORDER BY entry_no) = 1
