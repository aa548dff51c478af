SELECT * FROM merged_records
