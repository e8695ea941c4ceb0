-- The movie in each good details response.
-- uses: good_responses
SELECT * EXCLUDE (doc), 1 AS entry_no, requested_id AS movie_id, doc ->> 'title' AS title,
       doc ->> 'overview' AS overview, (doc ->> 'adult')::BOOLEAN AS adult,
       (doc ->> 'budget')::BIGINT AS budget, doc ->> 'homepage' AS homepage,
       doc ->> 'imdb_id' AS imdb_id, doc ->> 'status' AS status,
       CASE WHEN regexp_full_match(doc ->> 'release_date', '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(doc ->> 'release_date' AS DATE) END AS release_date,
       doc ->> 'tagline' AS tagline, (doc ->> 'video')::BOOLEAN AS video,
       CASE WHEN movie_id IS NULL THEN 'null_key'
            WHEN length(rtrim(title, ' ')) > 200 OR length(rtrim(overview, ' ')) > 1000
              OR length(rtrim(homepage, ' ')) > 200 OR length(rtrim(imdb_id, ' ')) > 50
              OR length(rtrim(status, ' ')) > 30 OR length(rtrim(tagline, ' ')) > 300
                THEN 'too_wide'
            WHEN (doc ->> 'release_date') <> '' AND release_date IS NULL THEN 'bad_date'
       END AS fault
FROM good_responses
WHERE endpoint = 'details'
