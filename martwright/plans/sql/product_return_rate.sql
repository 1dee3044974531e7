-- Mean of monthly product return rates and the pooled rate.
WITH sold AS (
  SELECT date_key // 100 ym, product_id, sum(quantity) units FROM cal_sales GROUP BY 1, 2),
ret AS (
  SELECT return_date_key // 100 ym, product_id, sum(return_quantity) returned
  FROM fact_returns WHERE return_date_key BETWEEN 20180101 AND 20271231 GROUP BY 1, 2),
m AS (
  SELECT s.units, coalesce(r.returned, 0) returned,
         CASE WHEN s.units = 0 THEN NULL ELSE (20000 * CAST(coalesce(r.returned, 0) AS HUGEINT) + s.units) // (2 * s.units) END rate_cents
  FROM sold s LEFT JOIN ret r ON r.ym = s.ym AND r.product_id = s.product_id)
SELECT CASE WHEN count(rate_cents) = 0 THEN NULL ELSE
         CAST((2 * sum(rate_cents) + count(rate_cents)) // (2 * count(rate_cents)) AS DECIMAL(38,0)) * 0.01 END mean_monthly_rate,
       CASE WHEN sum(units) = 0 THEN NULL ELSE
         CAST((20000 * CAST(sum(returned) AS HUGEINT) + sum(units)) // (2 * sum(units)) AS DECIMAL(38,0)) * 0.01 END pooled_rate
FROM m
