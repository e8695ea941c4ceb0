-- uses: judged_records
SELECT file_id, target_table, movie_id, second_key, count(*) AS copies,
       count(DISTINCT record_text) AS versions
FROM judged_records
WHERE has_key
GROUP BY ALL
HAVING copies > 1
