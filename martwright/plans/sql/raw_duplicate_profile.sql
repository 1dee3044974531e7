-- Exact duplicates, re-sent payloads and NULL or repeated keys per delivered feed.
SELECT 'raw_customers' table_name, count(*) total_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers)) distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT customer_id, first_name, last_name, email, phone, city, country, registration_date, customer_segment, updated_at FROM raw_customers)) distinct_payloads,
  count(DISTINCT customer_id) distinct_keys, count(*) FILTER (WHERE customer_id IS NULL) null_keys FROM raw_customers
UNION ALL
SELECT 'raw_products', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products)),
  (SELECT count(*) FROM (SELECT DISTINCT product_id, product_name, category, subcategory, brand, supplier_id, unit_cost, list_price, active_flag, updated_at FROM raw_products)),
  count(DISTINCT product_id), count(*) FILTER (WHERE product_id IS NULL) FROM raw_products
UNION ALL
SELECT 'raw_stores', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_stores)),
  (SELECT count(*) FROM (SELECT DISTINCT store_id, store_name, store_type, city, country, region, opening_date FROM raw_stores)),
  count(DISTINCT store_id), count(*) FILTER (WHERE store_id IS NULL) FROM raw_stores
UNION ALL
SELECT 'raw_sales_targets', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_sales_targets)),
  (SELECT count(*) FROM (SELECT DISTINCT store_id, "year", "month", sales_target, profit_target FROM raw_sales_targets)),
  count(DISTINCT store_id), count(*) FILTER (WHERE store_id IS NULL) FROM raw_sales_targets
UNION ALL
SELECT 'raw_orders', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)),
  (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id, store_id, order_date, order_status, currency, total_amount, created_at, updated_at FROM raw_orders)),
  count(DISTINCT order_id), count(*) FILTER (WHERE order_id IS NULL) FROM raw_orders
UNION ALL
SELECT 'raw_order_items', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_items)),
  (SELECT count(*) FROM (SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price, discount_amount, tax_amount FROM raw_order_items)),
  count(DISTINCT order_item_id), count(*) FILTER (WHERE order_item_id IS NULL) FROM raw_order_items
UNION ALL
SELECT 'raw_returns', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_returns)),
  (SELECT count(*) FROM (SELECT DISTINCT return_id, order_item_id, return_date, return_reason, return_quantity, refund_amount FROM raw_returns)),
  count(DISTINCT return_id), count(*) FILTER (WHERE return_id IS NULL) FROM raw_returns
