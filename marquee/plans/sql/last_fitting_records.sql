-- Of the fitting records with one target and key, the one written last.
-- uses: judged_records
SELECT * FROM judged_records
WHERE fits
QUALIFY record_id = max(record_id) OVER (PARTITION BY target_table, movie_id, second_key)
