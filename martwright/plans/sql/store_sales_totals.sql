-- Facts and net total of store STORE0005.
SELECT 'STORE0005' store_id, count(*) fact_rows, CAST(sum(net_amount) AS DECIMAL(24,2)) net_total
FROM fact_sales WHERE store_id = 'STORE0005'
