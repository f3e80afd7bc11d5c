-- Live products at or below their minimum quantity.
WITH v AS (SELECT product_id, sum(coalesce(stock_qty, 0.0)) AS s FROM product_variants GROUP BY 1),
p AS (
    SELECT p.id, p.name, p.min_qty,
           CASE WHEN p.type = 'sizes' THEN coalesce(v.s, 0.0) ELSE coalesce(p.stock_qty, 0.0) END AS stock
    FROM products p LEFT JOIN v ON v.product_id = p.id
    WHERE NOT coalesce(p.deleted, false)
)
SELECT id AS product_id, name, stock, min_qty FROM p WHERE min_qty IS NOT NULL AND stock <= min_qty
