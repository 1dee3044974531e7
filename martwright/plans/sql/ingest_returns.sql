-- Every delivered return, landed in full.
SELECT return_id, order_item_id, return_date, return_reason, return_quantity, refund_amount,
       source_file, 'returns_csv' source_system, ingestion_timestamp, batch_id,
       sha256(to_json(struct_pack(order_item_id := order_item_id, refund_amount := refund_amount,
              return_date := return_date, return_id := return_id, return_quantity := return_quantity,
              return_reason := return_reason))) record_hash
FROM landed_returns
