-- Reference formulation of one warehouse build from empty, for DuckDB over the
-- seven delivery tables. Watermarks are computed delivery by delivery with a
-- recursive CTE; staging picks the latest valid row with ROW_NUMBER.
-- Parameters: {run_date}.
c_in AS (
  SELECT NULLIF(customer_id,'') customer_id, NULLIF(first_name,'') first_name, NULLIF(last_name,'') last_name,
         NULLIF(email,'') email, NULLIF(phone,'') phone, NULLIF(city,'') city, NULLIF(country,'') country,
         NULLIF(registration_date,'') registration_date, NULLIF(customer_segment,'') customer_segment,
         NULLIF(updated_at,'') updated_at, source_file, ingestion_timestamp, batch_id,
         date_trunc('second', CAST(NULLIF(updated_at,'') AS TIMESTAMP)) AS t,
         dense_rank() OVER (ORDER BY ingestion_timestamp) AS k
  FROM raw_customers),
c_rec(k, wm) AS (
  SELECT 0, NULL::TIMESTAMP
  UNION ALL
  SELECT r.k + 1, greatest(r.wm, (SELECT max(i.t) FROM c_in i WHERE i.k = r.k + 1 AND (r.wm IS NULL OR i.t > r.wm)))
  FROM c_rec r WHERE r.k < (SELECT max(k) FROM c_in)),
landed_customers AS (
  SELECT i.*, sha256(to_json(struct_pack(city := i.city, country := i.country, customer_id := i.customer_id,
         customer_segment := i.customer_segment, email := i.email, first_name := i.first_name,
         last_name := i.last_name, phone := i.phone, registration_date := i.registration_date,
         updated_at := i.updated_at))) AS record_hash, r.wm
  FROM c_in i JOIN c_rec r ON r.k = i.k - 1 WHERE r.wm IS NULL OR i.t > r.wm),
p_in AS (
  SELECT NULLIF(product_id,'') product_id, NULLIF(product_name,'') product_name, NULLIF(category,'') category,
         NULLIF(subcategory,'') subcategory, NULLIF(brand,'') brand, NULLIF(supplier_id,'') supplier_id,
         NULLIF(unit_cost,'') unit_cost, NULLIF(list_price,'') list_price, NULLIF(active_flag,'') active_flag,
         NULLIF(updated_at,'') updated_at, source_file, ingestion_timestamp, batch_id,
         date_trunc('second', CAST(NULLIF(updated_at,'') AS TIMESTAMP)) AS t,
         dense_rank() OVER (ORDER BY ingestion_timestamp) AS k
  FROM raw_products),
p_rec(k, wm) AS (
  SELECT 0, NULL::TIMESTAMP
  UNION ALL
  SELECT r.k + 1, greatest(r.wm, (SELECT max(i.t) FROM p_in i WHERE i.k = r.k + 1 AND (r.wm IS NULL OR i.t > r.wm)))
  FROM p_rec r WHERE r.k < (SELECT max(k) FROM p_in)),
landed_products AS (
  SELECT i.*, r.wm FROM p_in i JOIN p_rec r ON r.k = i.k - 1 WHERE r.wm IS NULL OR i.t > r.wm),
o_in AS (
  SELECT NULLIF(order_id,'') order_id, NULLIF(customer_id,'') customer_id, NULLIF(store_id,'') store_id,
         NULLIF(order_date,'') order_date, NULLIF(order_status,'') order_status, NULLIF(currency,'') currency,
         NULLIF(total_amount,'') total_amount, NULLIF(created_at,'') created_at, NULLIF(updated_at,'') updated_at,
         source_file, ingestion_timestamp, batch_id,
         date_trunc('second', CAST(NULLIF(updated_at,'') AS TIMESTAMP)) AS t,
         dense_rank() OVER (ORDER BY ingestion_timestamp) AS k
  FROM raw_orders),
o_rec(k, wm) AS (
  SELECT 0, NULL::TIMESTAMP
  UNION ALL
  SELECT r.k + 1, greatest(r.wm, (SELECT max(i.t) FROM o_in i WHERE i.k = r.k + 1 AND (r.wm IS NULL OR i.t > r.wm)))
  FROM o_rec r WHERE r.k < (SELECT max(k) FROM o_in)),
landed_orders AS (
  SELECT i.*, r.wm FROM o_in i JOIN o_rec r ON r.k = i.k - 1 WHERE r.wm IS NULL OR i.t > r.wm),
landed_items AS (
  SELECT NULLIF(order_item_id,'') order_item_id, NULLIF(order_id,'') order_id, NULLIF(product_id,'') product_id,
         NULLIF(quantity,'') quantity, NULLIF(unit_price,'') unit_price, NULLIF(discount_amount,'') discount_amount,
         NULLIF(tax_amount,'') tax_amount, source_file, ingestion_timestamp, batch_id
  FROM raw_order_items),
landed_returns AS (
  SELECT NULLIF(return_id,'') return_id, NULLIF(order_item_id,'') order_item_id, NULLIF(return_date,'') return_date,
         NULLIF(return_reason,'') return_reason, NULLIF(return_quantity,'') return_quantity,
         NULLIF(refund_amount,'') refund_amount, source_file, ingestion_timestamp, batch_id
  FROM raw_returns),
landed_stores AS (
  SELECT NULLIF(store_id,'') store_id, NULLIF(store_name,'') store_name, NULLIF(store_type,'') store_type,
         NULLIF(city,'') city, NULLIF(country,'') country, NULLIF(region,'') region,
         NULLIF(opening_date,'') opening_date, source_file, ingestion_timestamp, batch_id
  FROM raw_stores),
landed_targets AS (
  SELECT NULLIF(store_id,'') store_id, NULLIF("year",'') AS "year", NULLIF("month",'') AS "month",
         NULLIF(sales_target,'') sales_target, NULLIF(profit_target,'') profit_target, source_file,
         ingestion_timestamp, batch_id
  FROM raw_sales_targets),
customers_clean AS (
  SELECT customer_id, first_name, last_name, email, phone, city, country, CAST(registration_date AS DATE) registration_date,
         customer_segment, CAST(updated_at AS TIMESTAMP) updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY CAST(updated_at AS TIMESTAMP) DESC,
               ingestion_timestamp DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
               phone DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST,
               registration_date DESC NULLS LAST, customer_segment DESC NULLS LAST, updated_at DESC NULLS LAST) rn
        FROM landed_customers
        WHERE customer_id IS NOT NULL
          AND regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}'))
  WHERE rn = 1),
products_clean AS (
  SELECT product_id, product_name, category, subcategory, brand, supplier_id,
         CAST(ROUND(CAST(unit_cost AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) unit_cost,
         CAST(ROUND(CAST(list_price AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) list_price,
         active_flag, CAST(updated_at AS TIMESTAMP) updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY CAST(updated_at AS TIMESTAMP) DESC,
               ingestion_timestamp DESC, product_name DESC NULLS LAST, category DESC NULLS LAST,
               subcategory DESC NULLS LAST, brand DESC NULLS LAST, supplier_id DESC NULLS LAST,
               unit_cost DESC NULLS LAST, list_price DESC NULLS LAST, active_flag DESC NULLS LAST,
               updated_at DESC NULLS LAST) rn
        FROM landed_products
        WHERE category IS NOT NULL AND CAST(list_price AS DECIMAL(38,10)) >= 0
          AND CAST(unit_cost AS DECIMAL(38,10)) >= 0)
  WHERE rn = 1),
orders_clean AS (
  SELECT order_id, customer_id, store_id, CAST(order_date AS DATE) order_date, order_status, currency,
         CAST(ROUND(CAST(total_amount AS DECIMAL(38,10)), 2) AS DECIMAL(14,2)) total_amount,
         CAST(created_at AS TIMESTAMP) created_at, CAST(updated_at AS TIMESTAMP) updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY CAST(updated_at AS TIMESTAMP) DESC,
               ingestion_timestamp DESC, customer_id DESC NULLS LAST, store_id DESC NULLS LAST,
               order_date DESC NULLS LAST, order_status DESC NULLS LAST, currency DESC NULLS LAST,
               total_amount DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST) rn
        FROM landed_orders o
        WHERE customer_id IN (SELECT customer_id FROM customers_clean)
          AND CAST(order_date AS DATE) <= DATE '{run_date}'
          AND currency IN ('USD', 'EUR', 'GBP'))
  WHERE rn = 1),
order_items_clean AS (
  SELECT order_item_id, order_id, product_id,
         CAST(ROUND(CAST(quantity AS DECIMAL(38,10)), 0) AS BIGINT) quantity,
         CAST(ROUND(CAST(unit_price AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) unit_price,
         CAST(ROUND(CAST(discount_amount AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) discount_amount,
         CAST(ROUND(CAST(tax_amount AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) tax_amount
  FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY ingestion_timestamp DESC,
               order_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
               unit_price DESC NULLS LAST, discount_amount DESC NULLS LAST, tax_amount DESC NULLS LAST) rn
        FROM landed_items
        WHERE CAST(quantity AS DECIMAL(38,10)) > 0 AND CAST(unit_price AS DECIMAL(38,10)) >= 0
          AND order_id IN (SELECT order_id FROM orders_clean)
          AND product_id IN (SELECT product_id FROM products_clean))
  WHERE rn = 1),
returns_clean AS (
  SELECT return_id, order_item_id, CAST(return_date AS DATE) return_date, return_reason,
         CAST(ROUND(CAST(return_quantity AS DECIMAL(38,10)), 0) AS BIGINT) return_quantity,
         CAST(ROUND(CAST(refund_amount AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) refund_amount
  FROM (SELECT *, row_number() OVER (PARTITION BY return_id ORDER BY ingestion_timestamp DESC,
               order_item_id DESC NULLS LAST, return_date DESC NULLS LAST, return_reason DESC NULLS LAST,
               return_quantity DESC NULLS LAST, refund_amount DESC NULLS LAST) rn
        FROM landed_returns
        WHERE CAST(return_quantity AS DECIMAL(38,10)) > 0 AND CAST(refund_amount AS DECIMAL(38,10)) >= 0
          AND order_item_id IN (SELECT order_item_id FROM order_items_clean))
  WHERE rn = 1),
dim_store AS (
  SELECT store_id, store_name, store_type, city, country, region, CAST(opening_date AS DATE) opening_date
  FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY ingestion_timestamp DESC,
               store_name DESC NULLS LAST, store_type DESC NULLS LAST, city DESC NULLS LAST,
               country DESC NULLS LAST, region DESC NULLS LAST, opening_date DESC NULLS LAST) rn
        FROM landed_stores)
  WHERE rn = 1),
fact_sales AS (
  SELECT i.order_item_id, o.order_id,
         CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date) AS INTEGER) date_key,
         o.customer_id, i.product_id, o.store_id, o.order_status, 'WEB' channel_code,
         i.quantity, i.unit_price, i.discount_amount, i.tax_amount,
         CAST(i.quantity * i.unit_price AS DECIMAL(14,2)) gross_amount,
         CAST(i.quantity * i.unit_price - i.discount_amount + i.tax_amount AS DECIMAL(14,2)) net_amount,
         CAST(i.quantity * p.unit_cost AS DECIMAL(14,2)) cost_amount,
         CAST(i.quantity * i.unit_price - i.discount_amount + i.tax_amount - i.quantity * p.unit_cost AS DECIMAL(14,2)) profit_amount,
         p.category
  FROM order_items_clean i
  JOIN orders_clean o ON o.order_id = i.order_id
  JOIN customers_clean c ON c.customer_id = o.customer_id
  JOIN products_clean p ON p.product_id = i.product_id
  JOIN dim_store s ON s.store_id = o.store_id
  WHERE o.order_status IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED')),
fact_returns AS (
  SELECT r.return_id, r.order_item_id,
         CAST(year(r.return_date) * 10000 + month(r.return_date) * 100 + day(r.return_date) AS INTEGER) return_date_key,
         o.customer_id, i.product_id, o.store_id, r.return_quantity, r.refund_amount, r.return_reason
  FROM returns_clean r
  JOIN order_items_clean i ON i.order_item_id = r.order_item_id
  JOIN orders_clean o ON o.order_id = i.order_id
  JOIN customers_clean c ON c.customer_id = o.customer_id
  JOIN products_clean p ON p.product_id = i.product_id
  JOIN dim_store s ON s.store_id = o.store_id),
fact_sales_target AS (
  SELECT store_id, month_date_key,
         CAST(ROUND(CAST(sales_target AS DECIMAL(38,10)), 2) AS DECIMAL(14,2)) sales_target,
         CAST(ROUND(CAST(profit_target AS DECIMAL(38,10)), 2) AS DECIMAL(14,2)) profit_target
  FROM (SELECT *, CAST("year" || lpad("month", 2, '0') || '01' AS INTEGER) month_date_key,
               row_number() OVER (PARTITION BY store_id, CAST("year" || lpad("month", 2, '0') || '01' AS INTEGER)
                                  ORDER BY ingestion_timestamp DESC, sales_target DESC NULLS LAST,
                                  profit_target DESC NULLS LAST, "year" DESC, "month" DESC) rn
        FROM landed_targets WHERE store_id IN (SELECT store_id FROM dim_store))
  WHERE rn = 1),
cal_sales AS (
  SELECT * FROM fact_sales WHERE date_key BETWEEN 20180101 AND 20271231)
