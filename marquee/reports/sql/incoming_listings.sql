-- uses: listing_entries
SELECT movie_id, vote_count, vote_average, popularity, country_code, fetch_date
FROM listing_entries
WHERE is_answer AND fault IS NULL
QUALIFY row_number() OVER (PARTITION BY movie_id, country_code, fetch_date
                           ORDER BY precedence, entry_no) = 1
