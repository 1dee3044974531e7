-- Ten products with the lowest revenue among those that sold.
SELECT CAST(row_number() OVER (ORDER BY revenue, product_id) AS INTEGER) "rank", product_id, product_name, revenue
FROM (SELECT f.product_id, max(p.product_name) product_name, CAST(sum(f.net_amount) AS DECIMAL(18,2)) revenue
      FROM cal_sales f JOIN products_clean p ON p.product_id = f.product_id GROUP BY f.product_id)
WHERE revenue IS NOT NULL
ORDER BY revenue, product_id LIMIT 10
