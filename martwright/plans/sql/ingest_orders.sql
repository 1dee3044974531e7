-- Landed order rows behind the delivery-by-delivery watermark.
SELECT order_id, customer_id, store_id, order_date, order_status, currency, total_amount, created_at, updated_at,
       source_file, 'orders_api' source_system, ingestion_timestamp, batch_id,
       sha256(to_json(struct_pack(created_at := created_at, currency := currency, customer_id := customer_id,
              order_date := order_date, order_id := order_id, order_status := order_status, store_id := store_id,
              total_amount := total_amount, updated_at := updated_at))) record_hash
FROM landed_orders
