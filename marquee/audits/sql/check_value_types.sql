-- uses: staged_fields
SELECT record_id, column_name, target_table, type AS expected_type, unquoted AS raw_value
FROM staged_fields
WHERE NOT converts
