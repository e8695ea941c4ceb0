-- The good responses, with what each is the latest of, and the precedence of its rows.
-- uses: judged_responses
SELECT * EXCLUDE (body, reason, movie_id),
       movie_id AS requested_id,
       row_number() OVER (PARTITION BY endpoint, fetch_date, movie_id, country_code, page
                          ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_answer,
       row_number() OVER (PARTITION BY endpoint, movie_id
                          ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_latest_of_movie,
       row_number() OVER (ORDER BY fetch_date DESC, page, fetched_at DESC, response_id DESC)
           AS precedence
FROM judged_responses
WHERE reason IS NULL
