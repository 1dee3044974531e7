-- Landed product rows behind the delivery-by-delivery watermark.
SELECT product_id, product_name, category, subcategory, brand, supplier_id, unit_cost, list_price, active_flag, updated_at,
       source_file, 'products_csv' source_system, ingestion_timestamp, batch_id,
       sha256(to_json(struct_pack(active_flag := active_flag, brand := brand, category := category,
              list_price := list_price, product_id := product_id, product_name := product_name,
              subcategory := subcategory, supplier_id := supplier_id, unit_cost := unit_cost,
              updated_at := updated_at))) record_hash
FROM landed_products
