-- uses: review_entries
SELECT movie_id, review_id, author, review_text, url
FROM review_entries
WHERE is_answer AND fault IS NULL AND total_results > 0
QUALIFY row_number() OVER (PARTITION BY movie_id, review_id ORDER BY precedence, entry_no) = 1
