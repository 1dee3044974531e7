-- Rows per mart refreshed from the built warehouse.
SELECT 'daily_sales' table_name, count(*) row_count FROM (SELECT DISTINCT date_key, store_id FROM cal_sales)
UNION ALL SELECT 'monthly_product_performance', count(*) FROM (SELECT DISTINCT date_key // 100, product_id FROM cal_sales)
UNION ALL SELECT 'customer_360_summary', count(*) FROM (SELECT DISTINCT customer_id FROM cal_sales)
UNION ALL SELECT 'store_target_performance', count(*) FROM fact_sales_target WHERE month_date_key BETWEEN 20180101 AND 20271231
UNION ALL SELECT 'monthly_sales_summary', count(*) FROM (SELECT DISTINCT date_key // 100, store_id FROM cal_sales)
