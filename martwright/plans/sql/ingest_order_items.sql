-- Every delivered order line, landed in full.
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_amount, tax_amount,
       source_file, 'order_items_csv' source_system, ingestion_timestamp, batch_id,
       sha256(to_json(struct_pack(discount_amount := discount_amount, order_id := order_id,
              order_item_id := order_item_id, product_id := product_id, quantity := quantity,
              tax_amount := tax_amount, unit_price := unit_price))) record_hash
FROM landed_items
