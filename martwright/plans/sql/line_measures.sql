-- Line measures of every clean order line, cost from its clean product.
SELECT i.order_item_id, i.quantity, i.unit_price,
       CAST(i.quantity * i.unit_price AS DECIMAL(14,2)) gross_amount,
       CAST(i.quantity * i.unit_price - i.discount_amount + i.tax_amount AS DECIMAL(14,2)) net_amount,
       CAST(i.quantity * p.unit_cost AS DECIMAL(14,2)) cost_amount,
       CAST(i.quantity * i.unit_price - i.discount_amount + i.tax_amount - i.quantity * p.unit_cost AS DECIMAL(14,2)) profit_amount
FROM order_items_clean i JOIN products_clean p ON p.product_id = i.product_id
