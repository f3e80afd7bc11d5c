-- Days of stock left at the net daily sales of the 28 days before 2026-01-01.
WITH moves AS (SELECT DISTINCT * FROM stock_movements WHERE type IN ('sale', 'return')),
rate AS (
    SELECT product_id, sum(CASE WHEN type = 'sale' THEN qty ELSE -qty END) / 28 AS daily_rate
    FROM moves
    WHERE created_at >= TIMESTAMPTZ '2025-12-04 00:00:00+00'
      AND created_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    GROUP BY 1 HAVING sum(CASE WHEN type = 'sale' THEN qty ELSE -qty END) / 28 > 0
), b AS (SELECT product_id, sum(qty) AS purchased FROM purchase_items GROUP BY 1),
m AS (SELECT product_id, sum(CASE WHEN type = 'sale' THEN -qty ELSE qty END) AS net FROM moves GROUP BY 1)
SELECT r.product_id, coalesce(b.purchased, 0.0) + coalesce(m.net, 0.0) AS on_hand, r.daily_rate,
       (coalesce(b.purchased, 0.0) + coalesce(m.net, 0.0)) / r.daily_rate AS days_left
FROM rate r LEFT JOIN b ON b.product_id = r.product_id LEFT JOIN m ON m.product_id = r.product_id
