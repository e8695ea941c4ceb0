-- The review table once every good review page has been applied in the order of fetching.
-- uses: review_entries
WITH landed AS (
    SELECT movie_id, review_id, author, review_text, url
    FROM review_entries SEMI JOIN movie USING (movie_id)
    WHERE fault IS NULL AND total_results > 0
    QUALIFY row_number() OVER (PARTITION BY movie_id, review_id
                               ORDER BY fetched_at DESC, response_id DESC, entry_no) = 1
)
SELECT * FROM reviews ANTI JOIN landed USING (movie_id, review_id)
UNION ALL
SELECT * FROM landed
