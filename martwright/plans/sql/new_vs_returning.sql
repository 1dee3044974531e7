-- One-order customers against repeat customers.
WITH c AS (SELECT customer_id, sum(net_amount) v, count(DISTINCT order_id) n FROM cal_sales GROUP BY customer_id)
SELECT CASE WHEN n = 1 THEN 'one_order' ELSE 'repeat' END customer_type, count(*) customers,
       CAST(sum(v) AS DECIMAL(18,2)) revenue
FROM c WHERE n >= 1 GROUP BY 1
