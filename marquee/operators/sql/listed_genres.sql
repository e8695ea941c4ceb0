-- The genres of every entry in the tracked countries' listing answers.
-- uses: listing_entries
SELECT country_code, fetch_date, movie_id, genre_id
FROM (SELECT *, unnest(genre_ids) AS genre_id FROM listing_entries)
SEMI JOIN tracked_country_list USING (country_code)
WHERE is_answer AND fault IS NULL AND genre_id IS NOT NULL
