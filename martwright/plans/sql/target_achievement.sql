-- Share of target achieved per store over all target months.
WITH actual AS (
  SELECT store_id, date_key // 100 * 100 + 1 mk, sum(net_amount) net FROM cal_sales GROUP BY 1, 2),
j AS (
  SELECT t.store_id, t.sales_target, coalesce(a.net, 0) act
  FROM fact_sales_target t LEFT JOIN actual a ON a.store_id = t.store_id AND a.mk = t.month_date_key
  WHERE t.month_date_key BETWEEN 20180101 AND 20271231),
g AS (SELECT store_id, sum(act) actual, sum(sales_target) target FROM j GROUP BY store_id)
SELECT store_id, CAST(actual AS DECIMAL(18,2)) actual, CAST(target AS DECIMAL(18,2)) target,
       CASE WHEN target = 0 OR target IS NULL THEN NULL ELSE
         CAST(sign(actual) * sign(target) * ((2 * abs(CAST(actual * 100 AS HUGEINT)) * 10000 + abs(CAST(target * 100 AS HUGEINT)))
              // (2 * abs(CAST(target * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END achievement_pct
FROM g
