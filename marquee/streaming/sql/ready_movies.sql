-- uses: good_responses
SELECT d.response_id AS details_response_id, c.response_id AS credits_response_id,
       requested_id AS movie_id, greatest(d.fetched_at, c.fetched_at) AS ready_at
FROM good_responses d JOIN good_responses c USING (requested_id)
WHERE d.endpoint = 'details' AND c.endpoint = 'credits'
  AND abs(epoch_us(d.fetched_at) - epoch_us(c.fetched_at)) <= epoch_us(INTERVAL 2 HOUR)
