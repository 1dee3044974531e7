-- Daily sales mart: per day, store and channel.
SELECT make_date(date_key // 10000, date_key // 100 % 100, date_key % 100) sales_date, f.store_id, s.store_name,
       channel_code, CAST(sum(gross_amount) AS DECIMAL(18,2)) gross_sales, CAST(sum(net_amount) AS DECIMAL(18,2)) net_sales,
       CAST(sum(profit_amount) AS DECIMAL(18,2)) profit, count(DISTINCT order_id) order_count,
       count(DISTINCT customer_id) customer_count, CAST(sum(quantity) AS BIGINT) units_sold
FROM cal_sales f JOIN dim_store s ON s.store_id = f.store_id
GROUP BY date_key, f.store_id, s.store_name, channel_code
