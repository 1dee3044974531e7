-- Store target mart: actual net sales per target month.
WITH actual AS (
  SELECT store_id, date_key // 100 * 100 + 1 mk, sum(net_amount) net FROM cal_sales GROUP BY 1, 2),
j AS (
  SELECT t.store_id, t.month_date_key, t.sales_target, coalesce(a.net, 0) act
  FROM fact_sales_target t LEFT JOIN actual a ON a.store_id = t.store_id AND a.mk = t.month_date_key
  WHERE t.month_date_key BETWEEN 20180101 AND 20271231)
SELECT store_id, CAST(month_date_key // 10000 AS INTEGER) "year", CAST(month_date_key // 100 % 100 AS INTEGER) "month",
       CAST(act AS DECIMAL(18,2)) actual_sales, sales_target, CAST(act - sales_target AS DECIMAL(18,2)) target_variance,
       CASE WHEN sales_target = 0 OR sales_target IS NULL THEN NULL ELSE
         CAST(sign(act) * sign(sales_target) * ((2 * abs(CAST(act * 100 AS HUGEINT)) * 10000 + abs(CAST(sales_target * 100 AS HUGEINT)))
              // (2 * abs(CAST(sales_target * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END target_achievement_percentage
FROM j
