-- Per product: purchased, sold, returned and on hand.
WITH moves AS (SELECT DISTINCT * FROM stock_movements WHERE type IN ('sale', 'return')),
b AS (SELECT product_id, sum(qty) AS purchased FROM purchase_items GROUP BY 1),
m AS (SELECT product_id, sum(qty) FILTER (WHERE type = 'sale') AS sold,
             sum(qty) FILTER (WHERE type = 'return') AS returned FROM moves GROUP BY 1)
SELECT coalesce(b.product_id, m.product_id) AS product_id,
       coalesce(purchased, 0.0) AS purchased, coalesce(sold, 0.0) AS sold,
       coalesce(returned, 0.0) AS returned,
       coalesce(purchased, 0.0) - coalesce(sold, 0.0) + coalesce(returned, 0.0) AS on_hand
FROM b FULL JOIN m ON b.product_id = m.product_id
