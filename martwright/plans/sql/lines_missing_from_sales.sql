-- Landed lines that aren't sold, with the first reason that applies.
SELECT l.order_item_id, count(*) landed_rows,
       CASE WHEN any_value(i.order_item_id) IS NOT NULL AND any_value(o.store_id) IS NULL THEN 'unknown store'
            WHEN any_value(i.order_item_id) IS NOT NULL AND any_value(o.store_id) NOT IN (SELECT store_id FROM dim_store) THEN 'unknown store'
            WHEN any_value(i.order_item_id) IS NOT NULL THEN 'unknown status'
            WHEN bool_or(coalesce(CAST(l.quantity AS DECIMAL(38,10)) <= 0, false) OR coalesce(CAST(l.unit_price AS DECIMAL(38,10)) < 0, false)
                 OR l.order_id IS NULL OR l.order_id NOT IN (SELECT order_id FROM orders_clean)
                 OR l.product_id IS NULL OR l.product_id NOT IN (SELECT product_id FROM products_clean)) THEN 'rejected'
            ELSE 'undecided' END outcome
FROM landed_items l LEFT JOIN order_items_clean i ON i.order_item_id = l.order_item_id LEFT JOIN orders_clean o ON o.order_id = i.order_id
WHERE l.order_item_id NOT IN (SELECT order_item_id FROM fact_sales)
GROUP BY l.order_item_id
