-- Rows per table after one build from empty.
SELECT 'customers_clean' table_name, count(*) row_count FROM customers_clean
UNION ALL SELECT 'products_clean', count(*) FROM products_clean
UNION ALL SELECT 'orders_clean', count(*) FROM orders_clean
UNION ALL SELECT 'order_items_clean', count(*) FROM order_items_clean
UNION ALL SELECT 'returns_clean', count(*) FROM returns_clean
UNION ALL SELECT 'rejected_records', (
  SELECT count(*) FROM landed_customers WHERE customer_id IS NULL OR NOT coalesce(regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}'), false))
  + (SELECT count(*) FILTER (WHERE CAST(list_price AS DECIMAL(38,10)) < 0) + count(*) FILTER (WHERE CAST(unit_cost AS DECIMAL(38,10)) < 0)
            + count(*) FILTER (WHERE category IS NULL) FROM landed_products)
  + (SELECT count(*) FILTER (WHERE customer_id IS NULL) + count(*) FILTER (WHERE CAST(order_date AS DATE) > DATE '{run_date}')
            + count(*) FILTER (WHERE currency IS NOT NULL AND currency NOT IN ('USD', 'EUR', 'GBP'))
            + count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers_clean))
     FROM landed_orders)
  + (SELECT count(*) FILTER (WHERE CAST(quantity AS DECIMAL(38,10)) <= 0) + count(*) FILTER (WHERE CAST(unit_price AS DECIMAL(38,10)) < 0)
            + count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM orders_clean))
            + count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products_clean))
     FROM landed_items)
  + (SELECT count(*) FILTER (WHERE CAST(return_quantity AS DECIMAL(38,10)) <= 0) + count(*) FILTER (WHERE CAST(refund_amount AS DECIMAL(38,10)) < 0)
            + count(*) FILTER (WHERE order_item_id IS NULL OR order_item_id NOT IN (SELECT order_item_id FROM order_items_clean))
     FROM landed_returns)
UNION ALL SELECT 'dim_date', 3652
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'dim_sales_channel', 4
UNION ALL SELECT 'dim_order_status', 5
UNION ALL SELECT 'dim_customer', count(*) FROM customers_clean
UNION ALL SELECT 'dim_product', count(*) FROM products_clean
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'fact_returns', count(*) FROM fact_returns
UNION ALL SELECT 'fact_sales_target', count(*) FROM fact_sales_target
