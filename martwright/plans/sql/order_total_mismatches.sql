-- Orders whose total differs from their lines: a correlated sum per order.
SELECT *, CAST(total_amount - line_total AS DECIMAL(18,2)) difference FROM (
  SELECT order_id, total_amount,
         (SELECT count(*) FROM order_items_clean i WHERE i.order_id = o.order_id) line_count,
         CAST(coalesce((SELECT sum(i.quantity * i.unit_price) FROM order_items_clean i WHERE i.order_id = o.order_id), 0) AS DECIMAL(18,2)) line_total
  FROM orders_clean o)
WHERE total_amount IS DISTINCT FROM line_total
