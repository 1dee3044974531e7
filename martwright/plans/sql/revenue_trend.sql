-- Monthly revenue from the daily sales mart.
SELECT CAST(date_key // 10000 AS INTEGER) "year", CAST(date_key // 100 % 100 AS INTEGER) "month",
       CAST(sum(net_amount) AS DECIMAL(18,2)) revenue
FROM cal_sales f WHERE f.store_id IN (SELECT store_id FROM dim_store) GROUP BY 1, 2
