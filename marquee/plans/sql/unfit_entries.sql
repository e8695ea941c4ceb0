-- uses: genre_entries, listing_entries, movie_entries, company_entries
-- uses: cast_entries, crew_entries, review_entries
WITH entries (target_table, key, response_id, entry_no, fault, is_answer) AS (
    SELECT 'genre_type', genre_id::VARCHAR, response_id, entry_no, fault, is_answer
    FROM genre_entries
    UNION ALL
    SELECT 'now_playing', movie_id::VARCHAR, response_id, entry_no, fault, is_answer
    FROM listing_entries
    UNION ALL
    SELECT 'movie', movie_id::VARCHAR, response_id, entry_no, fault, is_answer FROM movie_entries
    UNION ALL
    SELECT 'production_company', company_id::VARCHAR, response_id, entry_no, fault, is_answer
    FROM company_entries
    UNION ALL
    SELECT 'movie_cast', cast_id::VARCHAR, response_id, entry_no, fault, is_answer FROM cast_entries
    UNION ALL
    SELECT 'crew', credit_id, response_id, entry_no, fault, is_answer FROM crew_entries
    UNION ALL
    SELECT 'reviews', review_id, response_id, entry_no, fault, is_answer FROM review_entries
)
SELECT response_id, target_table, entry_no,
       coalesce(fault, CASE WHEN entry_no > min(entry_no) FILTER (fault IS NULL) OVER same_key
                            THEN 'repeated_key' END) AS reason
FROM entries
WHERE is_answer
WINDOW same_key AS (PARTITION BY response_id, target_table, key)
QUALIFY reason IS NOT NULL
