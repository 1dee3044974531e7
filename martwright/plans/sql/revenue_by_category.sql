-- Revenue, profit and units per current product category.
SELECT p.category, CAST(sum(f.net_amount) AS DECIMAL(18,2)) revenue, CAST(sum(f.profit_amount) AS DECIMAL(18,2)) profit,
       CAST(sum(f.quantity) AS BIGINT) units_sold
FROM cal_sales f JOIN products_clean p ON p.product_id = f.product_id GROUP BY p.category
