-- Customer mart.
WITH base AS (
  SELECT customer_id, sum(net_amount) spent, CAST(sum(net_amount) * 100 AS HUGEINT) cents,
         count(DISTINCT order_id) orders, min(date_key) first_key, max(date_key) last_key, sum(quantity) units
  FROM cal_sales GROUP BY customer_id),
cat AS (
  SELECT customer_id, category, sum(net_amount) net FROM fact_sales GROUP BY customer_id, category),
pref AS (
  SELECT customer_id, category FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY net DESC NULLS FIRST, category) rn FROM cat)
  WHERE rn = 1),
ret AS (SELECT customer_id, sum(return_quantity) returned FROM fact_returns GROUP BY customer_id)
SELECT b.customer_id, CAST(b.spent AS DECIMAL(18,2)) lifetime_value, CAST(b.orders AS BIGINT) total_orders,
       CAST(b.spent AS DECIMAL(18,2)) total_spent,
       CAST(sign(b.cents) * ((2 * abs(b.cents) + b.orders) // (2 * b.orders)) AS DECIMAL(38,0)) * 0.01 average_order_value,
       make_date(b.first_key // 10000, b.first_key // 100 % 100, b.first_key % 100) first_order_date,
       make_date(b.last_key // 10000, b.last_key // 100 % 100, b.last_key % 100) last_order_date,
       p.category preferred_category,
       CASE WHEN b.units = 0 THEN NULL
            ELSE CAST(((20000 * CAST(coalesce(r.returned, 0) AS HUGEINT) + b.units) // (2 * b.units)) AS DECIMAL(38,0)) * 0.01 END return_rate
FROM base b LEFT JOIN pref p ON p.customer_id = b.customer_id LEFT JOIN ret r ON r.customer_id = b.customer_id
