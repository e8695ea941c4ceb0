-- The entries of listings.
-- uses: list_entries
SELECT *, (entry ->> 'id')::BIGINT AS movie_id,
       (entry ->> 'vote_count')::DOUBLE AS vote_count,
       (entry ->> 'vote_average')::DOUBLE AS vote_average,
       (entry ->> 'popularity')::DOUBLE AS popularity,
       (entry -> 'genre_ids')::BIGINT[] AS genre_ids,
       CASE WHEN movie_id IS NULL THEN 'null_key' END AS fault
FROM list_entries
WHERE endpoint = 'now_playing'
