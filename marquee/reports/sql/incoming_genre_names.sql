-- uses: genre_entries
SELECT genre_id, genre_name, fetch_date
FROM genre_entries
WHERE is_answer AND fault IS NULL
QUALIFY row_number() OVER (PARTITION BY genre_id, fetch_date ORDER BY precedence, entry_no) = 1
