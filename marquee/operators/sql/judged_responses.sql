-- Each distinct response, with its body as doc if that is a JSON object, and why it is bad.
WITH parsed AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body END AS doc
    FROM (SELECT DISTINCT * FROM api_responses)
),
required (endpoint, member) AS (
    VALUES ('genre_list', 'genres'), ('now_playing', 'results'), ('details', 'id'),
           ('credits', 'cast'), ('reviews', 'results')
),
declared (endpoint, kind, paths) AS (
    VALUES ('genre_list', 'ARRAY', ['genres']),
           ('genre_list', 'OBJECT', ['genres[]']),
           ('genre_list', 'bigint', ['genres[].id']),
           ('now_playing', 'ARRAY', ['results', 'results[].genre_ids']),
           ('now_playing', 'OBJECT', ['results[]']),
           ('now_playing', 'bigint', ['results[].id', 'results[].genre_ids[]']),
           ('now_playing', 'double',
            ['results[].vote_count', 'results[].vote_average', 'results[].popularity']),
           ('details', 'ARRAY', ['production_companies']),
           ('details', 'OBJECT', ['production_companies[]']),
           ('details', 'bigint', ['id', 'budget', 'production_companies[].id']),
           ('details', 'BOOLEAN', ['adult', 'video']),
           ('credits', 'ARRAY', ['cast', 'crew']),
           ('credits', 'OBJECT', ['cast[]', 'crew[]']),
           ('credits', 'bigint', ['cast[].cast_id', 'cast[].id', 'crew[].id']),
           ('credits', 'int', ['cast[].gender', 'cast[].order', 'crew[].gender']),
           ('reviews', 'ARRAY', ['results']),
           ('reviews', 'OBJECT', ['results[]']),
           ('reviews', 'bigint', ['total_results'])
),
members AS (
    SELECT response_id, endpoint, node.type, node.atom::VARCHAR AS atom,
           regexp_replace(replace(node.fullkey[3:], '"', ''), '\[\d+\]', '[]', 'g') AS path
    FROM parsed, json_tree(doc) AS node
    WHERE node.type <> 'NULL'
),
mistyped AS (
    SELECT response_id
    FROM members
    JOIN (SELECT endpoint, kind, unnest(paths) AS path FROM declared) USING (endpoint, path)
    WHERE NOT CASE kind
        WHEN 'int' THEN type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(atom AS INTEGER) IS NOT NULL
        WHEN 'bigint' THEN type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(atom AS BIGINT) IS NOT NULL
        WHEN 'double' THEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        ELSE type = kind
    END
)
SELECT parsed.*,
       CASE
           WHEN member IS NULL THEN 'unknown_endpoint'
           WHEN body IS NULL OR body = '' THEN 'no_body'
           WHEN doc IS NULL THEN 'not_json'
           WHEN response_id IN (FROM mistyped) THEN 'wrong_type'
           WHEN (doc ->> member) IS NULL THEN 'missing_member'
       END AS reason
FROM parsed LEFT JOIN required USING (endpoint)
