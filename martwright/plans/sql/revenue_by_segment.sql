-- Customers and revenue per current customer segment.
WITH c AS (SELECT customer_id, sum(net_amount) v FROM cal_sales GROUP BY customer_id)
SELECT k.customer_segment, count(*) customers, CAST(sum(c.v) AS DECIMAL(18,2)) revenue
FROM c JOIN customers_clean k ON k.customer_id = c.customer_id GROUP BY k.customer_segment
