-- Net revenue and profit per store region.
SELECT s.region, CAST(sum(net_amount) AS DECIMAL(18,2)) revenue, CAST(sum(profit_amount) AS DECIMAL(18,2)) profit
FROM cal_sales f JOIN dim_store s ON s.store_id = f.store_id GROUP BY s.region
