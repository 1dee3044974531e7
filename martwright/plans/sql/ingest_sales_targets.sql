-- Every target delivery, landed in full.
SELECT store_id, "year", "month", sales_target, profit_target, source_file, 'sales_targets_csv' source_system,
       ingestion_timestamp, batch_id
FROM landed_targets
