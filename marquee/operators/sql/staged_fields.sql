-- One row per field of each well-formed staged record, cleaned and checked.
WITH layouts (target_table, separator, key_fields, definitions) AS (
    VALUES
    ('now_playing', ',', 1,
     ['movie_id bigint', 'vote_count double', 'vote_average double', 'popularity double']),
    ('genre', ',', 2, ['movie_id bigint', 'genre_id bigint']),
    ('movie', '~', 1,
     ['movie_id bigint', 'title string 200', 'overview string 1000', 'adult boolean',
      'budget bigint', 'homepage string 200', 'imdb_id string 50', 'status string 30',
      'release_date date', 'tagline string 300', 'video boolean']),
    ('movie_cast', '~', 2,
     ['movie_id bigint', 'cast_id bigint', 'person_id bigint', 'credit_id string 25',
      'gender int', 'name string 50', 'cast_order int', 'character_name string 50']),
    ('crew', '~', 2,
     ['movie_id bigint', 'credit_id string 25', 'person_id bigint', 'gender int',
      'department string 50', 'job string 50', 'name string 50']),
    ('production_company', '|', 2,
     ['movie_id bigint', 'company_id bigint', 'name string 100', 'origin_country string 2']),
    ('reviews', '|', 2,
     ['movie_id bigint', 'review_id string 25', 'author string 50', 'review_text string',
      'url string 75'])
),
split AS (
    SELECT *, regexp_extract_all(
        record_text || separator,
        format('("(?:[^"]|"")*"|[^{0}"\r\n]*)[{0}]', separator), 1) AS fields
    FROM staged_records JOIN layouts USING (target_table)
),
fields AS (
    SELECT * EXCLUDE (fields, definitions), generate_subscripts(fields, 1) AS position,
           unnest(fields) AS field, string_split(unnest(definitions), ' ') AS definition
    FROM split
    WHERE len(fields) = len(definitions)
      AND list_sum([length(f) + 1 FOR f IN fields]) = length(record_text) + 1
)
SELECT * EXCLUDE (field, definition), position <= key_fields AS is_key,
       definition[1] AS column_name, definition[2] AS type, definition[3]::INTEGER AS width,
       CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END AS unquoted,
       CASE WHEN target_table = 'production_company' AND unquoted = 'NULL' THEN NULL
            WHEN column_name IN ('credit_id', 'review_id', 'origin_country')
                THEN rtrim(unquoted, ' ')
            ELSE unquoted END AS unpadded,
       CASE WHEN type <> 'string' OR target_table IN ('production_company', 'reviews')
            THEN nullif(unpadded, '') ELSE unpadded END AS value,
       length(rtrim(value, ' '))::INTEGER AS text_length,
       value IS NULL OR CASE type
           WHEN 'int' THEN regexp_full_match(value, '-?\d+')
                           AND TRY_CAST(value AS INTEGER) IS NOT NULL
           WHEN 'bigint' THEN regexp_full_match(value, '-?\d+')
                              AND TRY_CAST(value AS BIGINT) IS NOT NULL
           WHEN 'double' THEN regexp_full_match(value, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')
                              AND isfinite(TRY_CAST(value AS DOUBLE)) IS TRUE
           WHEN 'boolean' THEN lower(value) IN ('true', 'false')
           WHEN 'date' THEN regexp_full_match(value, '\d{4}-\d\d-\d\d')
                            AND TRY_CAST(value AS DATE) IS NOT NULL
           ELSE TRUE END AS converts
FROM fields
