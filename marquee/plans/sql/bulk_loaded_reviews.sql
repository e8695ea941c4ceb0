-- The review table once the staged review files are upserted.
-- uses: last_fitting_records
WITH loaded AS (
    SELECT movie_id, fields[2] AS review_id, fields[3], fields[4], fields[5]
    FROM last_fitting_records
    WHERE target_table = 'reviews'
)
SELECT * FROM reviews ANTI JOIN loaded USING (movie_id, review_id)
UNION ALL
SELECT * FROM loaded
