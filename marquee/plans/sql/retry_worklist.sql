-- uses: judged_responses
SELECT endpoint, fetch_date, movie_id, country_code, page, count(*) OVER request AS attempts,
       fetched_at AS last_attempt_at,
       CASE WHEN json_type(doc, 'status_code') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> 'status_code' AS BIGINT) END AS last_status
FROM judged_responses
WINDOW request AS (PARTITION BY endpoint, fetch_date, movie_id, country_code, page)
QUALIFY row_number() OVER (request ORDER BY fetched_at DESC, response_id DESC) = 1
    AND count(reason) OVER request = attempts
