-- Monthly summary per store.
SELECT CAST(date_key // 10000 AS INTEGER) year_number, CAST(date_key // 100 % 100 AS INTEGER) month_number,
       f.store_id, s.store_name, CAST(sum(net_amount) AS DECIMAL(18,2)) revenue,
       CAST(sum(profit_amount) AS DECIMAL(18,2)) profit, CAST(sum(quantity) AS BIGINT) units_sold,
       count(DISTINCT order_id) order_count
FROM cal_sales f JOIN dim_store s ON s.store_id = f.store_id
GROUP BY 1, 2, f.store_id, s.store_name
