-- Quarantine log: one row per landed raw row and violated rule.
SELECT batch_id, 'RAW.CUSTOMERS' source_table,
       'NULL_ID_ROWID_' || batch_id || '_' || record_hash || '_' ||
         CAST(row_number() OVER (PARTITION BY batch_id, record_hash ORDER BY ingestion_timestamp) AS VARCHAR) record_key,
       'customer_id is NULL' rejection_reason,
       json_object('customer_id', customer_id, 'first_name', first_name, 'last_name', last_name, 'email', email)::VARCHAR record_payload
FROM landed_customers WHERE customer_id IS NULL
UNION ALL
SELECT batch_id, 'RAW.CUSTOMERS', customer_id, 'invalid email format', json_object('customer_id', customer_id, 'email', email)::VARCHAR
FROM landed_customers
WHERE customer_id IS NOT NULL AND NOT coalesce(regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}'), false)
UNION ALL
SELECT batch_id, 'RAW.PRODUCTS', product_id, 'list_price is negative', json_object('product_id', product_id, 'list_price', list_price)::VARCHAR
FROM landed_products WHERE CAST(list_price AS DECIMAL(38,10)) < 0
UNION ALL
SELECT batch_id, 'RAW.PRODUCTS', product_id, 'unit_cost is negative', json_object('product_id', product_id, 'unit_cost', unit_cost)::VARCHAR
FROM landed_products WHERE CAST(unit_cost AS DECIMAL(38,10)) < 0
UNION ALL
SELECT batch_id, 'RAW.PRODUCTS', product_id, 'category is NULL', json_object('product_id', product_id, 'category', category)::VARCHAR
FROM landed_products WHERE category IS NULL
UNION ALL
SELECT batch_id, 'RAW.ORDERS', order_id, 'customer_id is NULL', json_object('order_id', order_id, 'customer_id', customer_id)::VARCHAR
FROM landed_orders WHERE customer_id IS NULL
UNION ALL
SELECT batch_id, 'RAW.ORDERS', order_id, 'order_date is in the future', json_object('order_id', order_id, 'order_date', order_date)::VARCHAR
FROM landed_orders WHERE CAST(order_date AS DATE) > DATE '{run_date}'
UNION ALL
SELECT batch_id, 'RAW.ORDERS', order_id, 'unknown currency', json_object('order_id', order_id, 'currency', currency)::VARCHAR
FROM landed_orders WHERE currency IS NOT NULL AND currency NOT IN ('USD', 'EUR', 'GBP')
UNION ALL
SELECT batch_id, 'RAW.ORDERS', order_id, 'customer_id not found in CUSTOMERS_CLEAN', json_object('order_id', order_id, 'customer_id', customer_id)::VARCHAR
FROM landed_orders o WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers_clean c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT batch_id, 'RAW.ORDER_ITEMS', order_item_id, 'quantity is <= 0', json_object('order_item_id', order_item_id, 'quantity', quantity)::VARCHAR
FROM landed_items WHERE CAST(quantity AS DECIMAL(38,10)) <= 0
UNION ALL
SELECT batch_id, 'RAW.ORDER_ITEMS', order_item_id, 'unit_price is negative', json_object('order_item_id', order_item_id, 'unit_price', unit_price)::VARCHAR
FROM landed_items WHERE CAST(unit_price AS DECIMAL(38,10)) < 0
UNION ALL
SELECT batch_id, 'RAW.ORDER_ITEMS', order_item_id, 'order_id not found in ORDERS_CLEAN', json_object('order_item_id', order_item_id, 'order_id', order_id)::VARCHAR
FROM landed_items i WHERE NOT EXISTS (SELECT 1 FROM orders_clean o WHERE o.order_id = i.order_id)
UNION ALL
SELECT batch_id, 'RAW.ORDER_ITEMS', order_item_id, 'product_id not found in PRODUCTS_CLEAN', json_object('order_item_id', order_item_id, 'product_id', product_id)::VARCHAR
FROM landed_items i WHERE NOT EXISTS (SELECT 1 FROM products_clean p WHERE p.product_id = i.product_id)
UNION ALL
SELECT batch_id, 'RAW.RETURNS', return_id, 'return_quantity is <= 0', json_object('return_id', return_id, 'return_quantity', return_quantity)::VARCHAR
FROM landed_returns WHERE CAST(return_quantity AS DECIMAL(38,10)) <= 0
UNION ALL
SELECT batch_id, 'RAW.RETURNS', return_id, 'refund_amount is negative', json_object('return_id', return_id, 'refund_amount', refund_amount)::VARCHAR
FROM landed_returns WHERE CAST(refund_amount AS DECIMAL(38,10)) < 0
UNION ALL
SELECT batch_id, 'RAW.RETURNS', return_id, 'order_item_id not found in ORDER_ITEMS_CLEAN', json_object('return_id', return_id, 'order_item_id', order_item_id)::VARCHAR
FROM landed_returns r WHERE NOT EXISTS (SELECT 1 FROM order_items_clean i WHERE i.order_item_id = r.order_item_id)
