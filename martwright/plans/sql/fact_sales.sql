-- Sales fact: one row per clean line with a clean order, known store and status.
SELECT order_item_id, order_id, date_key, customer_id, product_id, store_id, order_status, channel_code,
       quantity, unit_price, discount_amount, tax_amount, gross_amount, net_amount, cost_amount, profit_amount
FROM fact_sales
