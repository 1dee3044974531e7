-- Monthly store targets, latest delivery per store and month.
SELECT store_id, month_date_key, sales_target, profit_target FROM fact_sales_target
