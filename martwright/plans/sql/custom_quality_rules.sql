-- Ids of landed rows that name no landed row of the feed they point to.
WITH checked AS (
  SELECT 'RAW.ORDERS' table_name, 'customer_exists' rule_name, customer_id IN (SELECT customer_id FROM landed_customers WHERE customer_id IS NOT NULL) known
  FROM landed_orders WHERE customer_id IS NOT NULL
  UNION ALL SELECT 'RAW.ORDERS', 'store_exists', store_id IN (SELECT store_id FROM landed_stores WHERE store_id IS NOT NULL)
  FROM landed_orders WHERE store_id IS NOT NULL
  UNION ALL SELECT 'RAW.ORDER_ITEMS', 'order_exists', order_id IN (SELECT order_id FROM landed_orders WHERE order_id IS NOT NULL)
  FROM landed_items WHERE order_id IS NOT NULL
  UNION ALL SELECT 'RAW.ORDER_ITEMS', 'product_exists', product_id IN (SELECT product_id FROM landed_products WHERE product_id IS NOT NULL)
  FROM landed_items WHERE product_id IS NOT NULL
  UNION ALL SELECT 'RAW.RETURNS', 'order_item_exists', order_item_id IN (SELECT order_item_id FROM landed_items WHERE order_item_id IS NOT NULL)
  FROM landed_returns WHERE order_item_id IS NOT NULL
  UNION ALL SELECT 'RAW.SALES_TARGETS', 'store_exists', store_id IN (SELECT store_id FROM landed_stores WHERE store_id IS NOT NULL)
  FROM landed_targets WHERE store_id IS NOT NULL)
SELECT table_name, rule_name, count(*) records_checked, count(*) FILTER (NOT known) records_failed,
       CAST((20000 * count(*) FILTER (NOT known) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 failure_percentage,
       CASE WHEN bool_and(known) THEN 'PASS' ELSE 'FAIL' END status
FROM checked GROUP BY table_name, rule_name
