-- Unread alerts after one low-stock alert per low live product.
WITH v AS (SELECT product_id, sum(coalesce(stock_qty, 0.0)) AS s FROM product_variants GROUP BY 1)
SELECT count(*) AS unread
FROM products p LEFT JOIN v ON v.product_id = p.id
WHERE NOT coalesce(p.deleted, false) AND p.min_qty IS NOT NULL
  AND CASE WHEN p.type = 'sizes' THEN coalesce(v.s, 0.0) ELSE coalesce(p.stock_qty, 0.0) END <= p.min_qty
