-- Every store extract, landed in full.
SELECT store_id, store_name, store_type, city, country, region, opening_date, source_file,
       'stores_csv' source_system, ingestion_timestamp, batch_id
FROM landed_stores
