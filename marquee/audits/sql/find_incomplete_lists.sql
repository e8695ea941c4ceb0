-- uses: good_responses, list_entries
WITH pages AS (
    SELECT response_id, endpoint, fetch_date, requested_id AS movie_id, country_code,
           CASE WHEN json_type(doc, 'total_results') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(doc ->> 'total_results' AS BIGINT) END AS total
    FROM good_responses
    WHERE is_answer AND endpoint IN ('now_playing', 'reviews')
),
ids AS (SELECT response_id, nullif(rtrim(entry ->> 'id', ' '), '') AS id FROM list_entries)
SELECT endpoint, fetch_date, movie_id, country_code, count(DISTINCT response_id) AS pages,
       max(total) AS claimed, count(DISTINCT id) AS landed, claimed - landed AS shortfall
FROM pages LEFT JOIN ids USING (response_id)
GROUP BY endpoint, fetch_date, movie_id, country_code
HAVING claimed > landed
