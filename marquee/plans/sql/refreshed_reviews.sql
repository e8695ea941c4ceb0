-- The review table once the landed reviews of stored movies are upserted.
-- uses: incoming_reviews
WITH landed AS (FROM incoming_reviews SEMI JOIN movie USING (movie_id))
SELECT * FROM reviews ANTI JOIN landed USING (movie_id, review_id)
UNION ALL
SELECT * FROM landed
