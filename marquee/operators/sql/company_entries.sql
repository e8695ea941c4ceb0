-- The companies in details.
-- uses: list_entries
SELECT *, requested_id AS movie_id, (entry ->> 'id')::BIGINT AS company_id,
       nullif(entry ->> 'name', '') AS name,
       nullif(rtrim(entry ->> 'origin_country', ' '), '') AS origin_country,
       CASE WHEN movie_id IS NULL OR company_id IS NULL THEN 'null_key'
            WHEN length(rtrim(name, ' ')) > 100 OR length(origin_country) > 2 THEN 'too_wide'
       END AS fault
FROM list_entries
WHERE endpoint = 'details'
