-- What replacing the genre names by the latest list changes.
-- uses: good_responses, latest_genre_names
WITH lookup AS (
    SELECT * FROM latest_genre_names
    UNION ALL
    SELECT * FROM genre_type WHERE NOT EXISTS (FROM good_responses WHERE endpoint = 'genre_list')
)
SELECT coalesce(o.genre_id, n.genre_id) AS genre_id, o.genre_name AS old_name,
       n.genre_name AS new_name,
       CASE WHEN o.genre_id IS NULL THEN 'added'
            WHEN n.genre_id IS NULL THEN 'removed'
            WHEN o.genre_name IS DISTINCT FROM n.genre_name THEN 'renamed'
            ELSE 'same' END AS change,
       (SELECT count(*) FROM genre g WHERE g.genre_id = coalesce(o.genre_id, n.genre_id))
           AS movie_count
FROM genre_type o FULL JOIN lookup n ON o.genre_id = n.genre_id
