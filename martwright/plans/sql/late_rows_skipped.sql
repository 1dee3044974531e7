-- Delivered rows of the watermarked feeds that never land.
SELECT 'customers_json' source_system, i.batch_id, i.customer_id record_id, i.updated_at, r.wm watermark
FROM c_in i JOIN c_rec r ON r.k = i.k - 1 WHERE NOT (r.wm IS NULL OR i.t > r.wm)
UNION ALL
SELECT 'products_csv', i.batch_id, i.product_id, i.updated_at, r.wm
FROM p_in i JOIN p_rec r ON r.k = i.k - 1 WHERE NOT (r.wm IS NULL OR i.t > r.wm)
UNION ALL
SELECT 'orders_api', i.batch_id, i.order_id, i.updated_at, r.wm
FROM o_in i JOIN o_rec r ON r.k = i.k - 1 WHERE NOT (r.wm IS NULL OR i.t > r.wm)
