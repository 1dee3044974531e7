-- Reject rows per source table and reason (the quarantine log's own rules, counted).
SELECT source_table, rejection_reason, count(*) rejected_rows FROM (
  SELECT 'RAW.CUSTOMERS' source_table, 'customer_id is NULL' rejection_reason FROM landed_customers WHERE customer_id IS NULL
  UNION ALL SELECT 'RAW.CUSTOMERS', 'invalid email format' FROM landed_customers
    WHERE customer_id IS NOT NULL AND NOT coalesce(regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}'), false)
  UNION ALL SELECT 'RAW.PRODUCTS', 'list_price is negative' FROM landed_products WHERE CAST(list_price AS DECIMAL(38,10)) < 0
  UNION ALL SELECT 'RAW.PRODUCTS', 'unit_cost is negative' FROM landed_products WHERE CAST(unit_cost AS DECIMAL(38,10)) < 0
  UNION ALL SELECT 'RAW.PRODUCTS', 'category is NULL' FROM landed_products WHERE category IS NULL
  UNION ALL SELECT 'RAW.ORDERS', 'customer_id is NULL' FROM landed_orders WHERE customer_id IS NULL
  UNION ALL SELECT 'RAW.ORDERS', 'order_date is in the future' FROM landed_orders WHERE CAST(order_date AS DATE) > DATE '{run_date}'
  UNION ALL SELECT 'RAW.ORDERS', 'unknown currency' FROM landed_orders WHERE currency IS NOT NULL AND currency NOT IN ('USD', 'EUR', 'GBP')
  UNION ALL SELECT 'RAW.ORDERS', 'customer_id not found in CUSTOMERS_CLEAN' FROM landed_orders o
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers_clean)
  UNION ALL SELECT 'RAW.ORDER_ITEMS', 'quantity is <= 0' FROM landed_items WHERE CAST(quantity AS DECIMAL(38,10)) <= 0
  UNION ALL SELECT 'RAW.ORDER_ITEMS', 'unit_price is negative' FROM landed_items WHERE CAST(unit_price AS DECIMAL(38,10)) < 0
  UNION ALL SELECT 'RAW.ORDER_ITEMS', 'order_id not found in ORDERS_CLEAN' FROM landed_items i
    WHERE NOT EXISTS (SELECT 1 FROM orders_clean o WHERE o.order_id = i.order_id)
  UNION ALL SELECT 'RAW.ORDER_ITEMS', 'product_id not found in PRODUCTS_CLEAN' FROM landed_items i
    WHERE NOT EXISTS (SELECT 1 FROM products_clean p WHERE p.product_id = i.product_id)
  UNION ALL SELECT 'RAW.RETURNS', 'return_quantity is <= 0' FROM landed_returns WHERE CAST(return_quantity AS DECIMAL(38,10)) <= 0
  UNION ALL SELECT 'RAW.RETURNS', 'refund_amount is negative' FROM landed_returns WHERE CAST(refund_amount AS DECIMAL(38,10)) < 0
  UNION ALL SELECT 'RAW.RETURNS', 'order_item_id not found in ORDER_ITEMS_CLEAN' FROM landed_returns r
    WHERE NOT EXISTS (SELECT 1 FROM order_items_clean i WHERE i.order_item_id = r.order_item_id)
) GROUP BY 1, 2
