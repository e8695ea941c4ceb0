-- The entries of genre lists.
-- uses: list_entries
SELECT *, (entry ->> 'id')::BIGINT AS genre_id, entry ->> 'name' AS genre_name,
       CASE WHEN genre_id IS NULL THEN 'null_key'
            WHEN length(rtrim(genre_name, ' ')) > 50 THEN 'too_wide' END AS fault
FROM list_entries
WHERE endpoint = 'genre_list'
