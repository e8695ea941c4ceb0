-- The entries of review pages.
-- uses: list_entries
SELECT *, requested_id AS movie_id, nullif(rtrim(entry ->> 'id', ' '), '') AS review_id,
       nullif(entry ->> 'author', '') AS author, nullif(entry ->> 'content', '') AS review_text,
       nullif(entry ->> 'url', '') AS url,
       CASE WHEN movie_id IS NULL OR review_id IS NULL THEN 'null_key'
            WHEN length(review_id) > 25 OR length(rtrim(author, ' ')) > 50
              OR length(rtrim(url, ' ')) > 75 THEN 'too_wide'
       END AS fault
FROM list_entries
WHERE endpoint = 'reviews'
