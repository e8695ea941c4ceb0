-- The cast in credits.
-- uses: list_entries
SELECT *, requested_id AS movie_id, (entry ->> 'cast_id')::BIGINT AS cast_id,
       (entry ->> 'id')::BIGINT AS person_id, rtrim(entry ->> 'credit_id', ' ') AS credit_id,
       (entry ->> 'gender')::INTEGER AS gender, entry ->> 'name' AS name,
       (entry ->> 'order')::INTEGER AS cast_order, entry ->> 'character' AS character_name,
       CASE WHEN movie_id IS NULL OR cast_id IS NULL THEN 'null_key'
            WHEN length(credit_id) > 25 OR length(rtrim(name, ' ')) > 50
              OR length(rtrim(character_name, ' ')) > 50 THEN 'too_wide'
       END AS fault
FROM list_entries
WHERE list = 'cast'
