-- Live products with stock on hand and no sale in the 90 days before 2026-01-01.
WITH moves AS (SELECT DISTINCT * FROM stock_movements WHERE type IN ('sale', 'return')),
b AS (SELECT product_id, sum(qty) AS purchased FROM purchase_items GROUP BY 1),
m AS (SELECT product_id, sum(CASE WHEN type = 'sale' THEN -qty ELSE qty END) AS net FROM moves GROUP BY 1),
oh AS (
    SELECT coalesce(b.product_id, m.product_id) AS product_id,
           coalesce(b.purchased, 0.0) + coalesce(m.net, 0.0) AS on_hand
    FROM b FULL JOIN m ON b.product_id = m.product_id
), last AS (
    SELECT product_id, max(created_at) AS last_sale_at FROM moves
    WHERE type = 'sale' AND created_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' GROUP BY 1
)
SELECT oh.product_id, p.name, oh.on_hand, l.last_sale_at
FROM oh JOIN products p ON p.id = oh.product_id AND NOT coalesce(p.deleted, false)
LEFT JOIN last l ON l.product_id = oh.product_id
WHERE oh.on_hand > 0
  AND (l.last_sale_at IS NULL OR l.last_sale_at < TIMESTAMPTZ '2025-10-03 00:00:00+00')
