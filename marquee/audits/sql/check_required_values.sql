-- uses: staged_fields
SELECT record_id, column_name, file_id, target_table
FROM staged_fields
WHERE is_key AND value IS NULL
