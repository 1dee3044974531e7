-- Monthly product mart; returns count in the month returned.
WITH sold AS (
  SELECT CAST(date_key // 10000 AS INTEGER) y, CAST(date_key // 100 % 100 AS INTEGER) m, product_id,
         sum(net_amount) revenue, sum(profit_amount) profit, sum(quantity) units
  FROM cal_sales GROUP BY 1, 2, 3),
ret AS (
  SELECT CAST(return_date_key // 10000 AS INTEGER) y, CAST(return_date_key // 100 % 100 AS INTEGER) m, product_id,
         sum(return_quantity) returned
  FROM fact_returns WHERE return_date_key BETWEEN 20180101 AND 20271231 GROUP BY 1, 2, 3)
SELECT s.y "year", s.m "month", s.product_id, p.product_name, p.category,
       CAST(s.revenue AS DECIMAL(18,2)) revenue, CAST(s.profit AS DECIMAL(18,2)) profit,
       CAST(s.units AS BIGINT) units_sold, CAST(coalesce(r.returned, 0) AS BIGINT) units_returned,
       CASE WHEN s.units = 0 THEN NULL
            ELSE CAST(((20000 * CAST(coalesce(r.returned, 0) AS HUGEINT) + s.units) // (2 * s.units)) AS DECIMAL(38,0)) * 0.01 END return_rate
FROM sold s LEFT JOIN ret r ON r.y = s.y AND r.m = s.m AND r.product_id = s.product_id
JOIN products_clean p ON p.product_id = s.product_id
