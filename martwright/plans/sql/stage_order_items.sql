SELECT * FROM order_items_clean
