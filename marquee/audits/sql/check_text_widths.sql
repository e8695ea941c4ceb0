-- uses: staged_fields
SELECT record_id, column_name, target_table, width AS declared_width, text_length
FROM staged_fields
WHERE text_length > width
