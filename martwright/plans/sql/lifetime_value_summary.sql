-- Spread of customer lifetime value.
WITH c AS (SELECT customer_id, sum(net_amount) v FROM cal_sales GROUP BY customer_id)
SELECT count(*) customers, CAST(sum(v) AS DECIMAL(18,2)) total_value,
       CASE WHEN count(v) = 0 THEN NULL ELSE
         CAST(sign(sum(v)) * ((2 * abs(CAST(sum(v) * 100 AS HUGEINT)) + count(v)) // (2 * count(v))) AS DECIMAL(38,0)) * 0.01 END mean_value,
       CAST(min(v) AS DECIMAL(18,2)) min_value, CAST(max(v) AS DECIMAL(18,2)) max_value
FROM c
