-- Each request's latest response, good or not.
SELECT endpoint, fetch_date, movie_id, country_code, page, response_id, fetched_at,
       count(*) OVER request AS attempts, body
FROM (SELECT DISTINCT * FROM api_responses)
WINDOW request AS (PARTITION BY endpoint, fetch_date, movie_id, country_code, page)
QUALIFY row_number() OVER (request ORDER BY fetched_at DESC, response_id DESC) = 1
