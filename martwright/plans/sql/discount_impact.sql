-- Per current product category: sales with and without a discount.
SELECT category, coalesce(discount_amount > 0, false) discounted, count(*) line_count, CAST(sum(quantity) AS BIGINT) units_sold,
       CAST(sum(gross_amount) AS DECIMAL(18,2)) gross_sales, CAST(sum(discount_amount) AS DECIMAL(18,2)) discount_total,
       CAST(sum(net_amount) AS DECIMAL(18,2)) net_sales, CAST(sum(profit_amount) AS DECIMAL(18,2)) profit,
       CAST(round(100 * sum(discount_amount) / nullif(sum(gross_amount), 0), 2) AS DECIMAL(14,2)) discount_pct,
       CAST(round(100 * sum(profit_amount) / nullif(sum(net_amount), 0), 2) AS DECIMAL(14,2)) margin_pct
FROM fact_sales GROUP BY ALL
