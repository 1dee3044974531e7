-- Sales facts per date-key range of the yearly layout.
SELECT r.range_name, CAST(count(f.date_key) AS BIGINT) fact_rows
FROM (VALUES ('before_2024', -2147483648, 20240101), ('y2024', 20240101, 20250101), ('y2025', 20250101, 20260101),
             ('y2026', 20260101, 20270101), ('y2027', 20270101, 20280101), ('from_2028', 20280101, 2147483647)) r(range_name, lo, hi)
LEFT JOIN fact_sales f ON f.date_key >= r.lo AND f.date_key < r.hi
GROUP BY r.range_name
