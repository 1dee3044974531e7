-- The sales fact with its order year.
SELECT order_item_id, CAST(date_key // 10000 AS INTEGER) "year", store_id, date_key, net_amount FROM fact_sales
