-- The genre table once each movie's last staged genre file is merged into it.
-- uses: judged_records
WITH loaded AS (
    SELECT DISTINCT movie_id, fields[2]::BIGINT FROM judged_records
    WHERE fits AND target_table = 'genre'
    QUALIFY file_id = arg_max(file_id, record_id) OVER (PARTITION BY movie_id)
)
SELECT * FROM genre ANTI JOIN loaded USING (movie_id)
UNION ALL
SELECT * FROM loaded
