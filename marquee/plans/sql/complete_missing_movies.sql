-- The missing movies that have both a fitting details row and good credits.
-- uses: incoming_movies, missing_movies, good_responses
SELECT *
FROM incoming_movies SEMI JOIN missing_movies USING (movie_id)
WHERE movie_id IN (SELECT requested_id FROM good_responses WHERE endpoint = 'credits')
