SELECT * FROM orders_clean
