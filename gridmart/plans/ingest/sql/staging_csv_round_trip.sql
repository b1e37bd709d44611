SELECT record_id, nullif(COLUMNS(* EXCLUDE (record_id, extracted_at)), ''), extracted_at
FROM retail_records
