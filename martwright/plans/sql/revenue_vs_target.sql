-- Actual against target per month, summed over stores.
WITH actual AS (
  SELECT store_id, date_key // 100 * 100 + 1 mk, sum(net_amount) net FROM cal_sales GROUP BY 1, 2),
j AS (
  SELECT t.month_date_key, t.sales_target, CAST(coalesce(a.net, 0) AS DECIMAL(18,2)) act
  FROM fact_sales_target t LEFT JOIN actual a ON a.store_id = t.store_id AND a.mk = t.month_date_key
  WHERE t.month_date_key BETWEEN 20180101 AND 20271231)
SELECT CAST(month_date_key // 10000 AS INTEGER) "year", CAST(month_date_key // 100 % 100 AS INTEGER) "month",
       CAST(sum(act) AS DECIMAL(18,2)) actual, CAST(sum(sales_target) AS DECIMAL(18,2)) target,
       CAST(sum(act) - sum(sales_target) AS DECIMAL(18,2)) variance
FROM j GROUP BY 1, 2
