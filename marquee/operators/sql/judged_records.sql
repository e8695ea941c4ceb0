-- Each staged record, with its cleaned values if it is well formed, its key and whether it fits.
-- uses: staged_fields
SELECT staged_records.*, fields, movie_id, second_key, has_key, fits
FROM staged_records
LEFT JOIN (
    SELECT record_id, list(value ORDER BY position) AS fields,
           max(TRY_CAST(value AS BIGINT)) FILTER (position = 1) AS movie_id,
           max(CASE type WHEN 'string' THEN value ELSE TRY_CAST(value AS BIGINT)::VARCHAR END)
               FILTER (is_key AND position = 2) AS second_key,
           bool_and(value IS NOT NULL AND converts) FILTER (is_key) AS has_key,
           has_key AND bool_and(converts AND (text_length > width) IS NOT TRUE) AS fits
    FROM staged_fields
    GROUP BY record_id
) USING (record_id)
