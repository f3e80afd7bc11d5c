-- Signed history: lots add, sales subtract, returns add.
WITH moves AS (SELECT DISTINCT * FROM stock_movements WHERE type IN ('sale', 'return'))
SELECT id AS source_id, 'purchase' AS kind, product_id, variant_id, qty AS signed_qty, created_at AS at
FROM purchase_items
UNION ALL
SELECT id, type, product_id, NULL, CASE WHEN type = 'sale' THEN -qty ELSE qty END, created_at
FROM moves
