-- uses: judged_records
SELECT file_id, target_table, count(*) AS records, count(*) FILTER (fields IS NULL) AS malformed,
       count(*) FILTER (NOT fits) AS unfit,
       count(*) FILTER (fits) - count(DISTINCT (movie_id, second_key)) FILTER (fits) AS repeated,
       malformed + unfit + repeated = 0 AS accepted
FROM judged_records
GROUP BY file_id, target_table
