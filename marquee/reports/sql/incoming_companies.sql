-- uses: company_entries
SELECT movie_id, company_id, name, origin_country
FROM company_entries
WHERE is_answer AND fault IS NULL
QUALIFY row_number() OVER (PARTITION BY movie_id, company_id ORDER BY precedence, entry_no) = 1
