-- The genre names in the latest good list.
-- uses: good_responses, genre_entries
SELECT genre_id, genre_name
FROM genre_entries
WHERE fault IS NULL
  AND response_id = (SELECT response_id FROM good_responses WHERE endpoint = 'genre_list'
                     ORDER BY fetched_at DESC, response_id DESC LIMIT 1)
QUALIFY row_number() OVER (PARTITION BY genre_id ORDER BY entry_no) = 1
