-- The update that counts for each record.
SELECT * FROM survey_updates
QUALIFY row_number() OVER (PARTITION BY record_no ORDER BY revised_at DESC, update_id DESC) = 1
