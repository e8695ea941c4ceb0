-- Every entry of every list in the good responses.
-- uses: good_responses
WITH lists (endpoint, list) AS (
    VALUES ('genre_list', 'genres'), ('now_playing', 'results'),
           ('details', 'production_companies'), ('credits', 'cast'), ('credits', 'crew'),
           ('reviews', 'results')
)
SELECT * EXCLUDE (doc, entries),
       TRY_CAST(doc ->> 'total_results' AS BIGINT) AS total_results,
       generate_subscripts(entries, 1)::INTEGER AS entry_no,
       unnest(entries) AS entry
FROM (SELECT *, (doc -> list)::JSON[] AS entries FROM good_responses JOIN lists USING (endpoint))
