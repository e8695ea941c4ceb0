-- The stored movies without credits, and the credits that have landed for them.
-- uses: good_responses, cast_entries, crew_entries
SELECT m.movie_id, r.response_id,
       (SELECT count(DISTINCT cast_id) FROM cast_entries e
        WHERE e.response_id = r.response_id AND fault IS NULL) AS cast_rows,
       (SELECT count(DISTINCT credit_id) FROM crew_entries e
        WHERE e.response_id = r.response_id AND fault IS NULL) AS crew_rows
FROM (FROM movie ANTI JOIN movie_cast USING (movie_id) ANTI JOIN crew USING (movie_id)) m
LEFT JOIN (FROM good_responses WHERE endpoint = 'credits' AND is_latest_of_movie) r
  ON r.requested_id = m.movie_id
