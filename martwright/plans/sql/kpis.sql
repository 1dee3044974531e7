-- Headline figures over all sales facts.
WITH a AS (
  SELECT sum(net_amount) revenue, sum(profit_amount) profit, count(DISTINCT order_id) orders,
         count(DISTINCT customer_id) customers, sum(quantity) units FROM fact_sales)
SELECT CAST(revenue AS DECIMAL(18,2)) revenue, CAST(profit AS DECIMAL(18,2)) profit,
       CASE WHEN revenue = 0 OR revenue IS NULL THEN NULL ELSE
         CAST(sign(profit) * sign(revenue) * ((2 * abs(CAST(profit * 100 AS HUGEINT)) * 10000 + abs(CAST(revenue * 100 AS HUGEINT)))
              // (2 * abs(CAST(revenue * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END margin_pct,
       CAST(orders AS BIGINT) orders, CAST(customers AS BIGINT) customers, CAST(units AS BIGINT) units,
       CASE WHEN orders = 0 THEN NULL ELSE
         CAST(sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + orders) // (2 * orders)) AS DECIMAL(38,0)) * 0.01 END average_order_value
FROM a
