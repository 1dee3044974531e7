SELECT * FROM customers_clean
