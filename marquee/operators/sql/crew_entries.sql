-- The crew in credits.
-- uses: list_entries
SELECT *, requested_id AS movie_id, rtrim(entry ->> 'credit_id', ' ') AS credit_id,
       (entry ->> 'id')::BIGINT AS person_id, (entry ->> 'gender')::INTEGER AS gender,
       entry ->> 'department' AS department, entry ->> 'job' AS job, entry ->> 'name' AS name,
       CASE WHEN movie_id IS NULL OR credit_id IS NULL THEN 'null_key'
            WHEN length(credit_id) > 25 OR length(rtrim(department, ' ')) > 50
              OR length(rtrim(job, ' ')) > 50 OR length(rtrim(name, ' ')) > 50 THEN 'too_wide'
       END AS fault
FROM list_entries
WHERE list = 'crew'
