-- Sales of one customer, one product and one store in the first half of 2026.
WITH ranged AS (SELECT * FROM fact_sales WHERE date_key BETWEEN 20260101 AND 20260630)
SELECT 'customer' lookup, 'CUST0000000042' lookup_id, count(*) fact_rows, CAST(sum(net_amount) AS DECIMAL(24,2)) net_total
FROM ranged WHERE customer_id = 'CUST0000000042'
UNION ALL
SELECT 'product', 'PROD000007', count(*), CAST(sum(net_amount) AS DECIMAL(24,2)) FROM ranged WHERE product_id = 'PROD000007'
UNION ALL
SELECT 'store', 'STORE0005', count(*), CAST(sum(net_amount) AS DECIMAL(24,2)) FROM ranged WHERE store_id = 'STORE0005'
