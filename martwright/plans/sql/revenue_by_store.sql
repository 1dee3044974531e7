-- Net revenue per store.
SELECT f.store_id, s.store_name, CAST(sum(net_amount) AS DECIMAL(18,2)) revenue
FROM cal_sales f JOIN dim_store s ON s.store_id = f.store_id GROUP BY f.store_id, s.store_name
