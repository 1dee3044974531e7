-- Net revenue, profit and margin per store.
WITH a AS (SELECT store_id, sum(net_amount) revenue, sum(profit_amount) profit FROM cal_sales GROUP BY store_id)
SELECT store_id, CAST(revenue AS DECIMAL(18,2)) revenue, CAST(profit AS DECIMAL(18,2)) profit,
       CASE WHEN revenue = 0 OR revenue IS NULL THEN NULL ELSE
         CAST(sign(profit) * sign(revenue) * ((2 * abs(CAST(profit * 100 AS HUGEINT)) * 10000 + abs(CAST(revenue * 100 AS HUGEINT)))
              // (2 * abs(CAST(revenue * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END margin_pct
FROM a
