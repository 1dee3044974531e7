-- Landed customer rows behind the delivery-by-delivery watermark.
SELECT customer_id, first_name, last_name, email, phone, city, country, registration_date, customer_segment, updated_at,
       source_file, 'customers_json' source_system, ingestion_timestamp, batch_id, record_hash
FROM landed_customers
