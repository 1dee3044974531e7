-- Ten customers with the highest lifetime value.
WITH c AS (SELECT customer_id, CAST(sum(net_amount) AS DECIMAL(18,2)) v, count(DISTINCT order_id) n
           FROM cal_sales GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY v DESC, customer_id) AS INTEGER) "rank", customer_id, v lifetime_value,
       CAST(n AS BIGINT) total_orders
FROM c WHERE v IS NOT NULL ORDER BY v DESC, customer_id LIMIT 10
