-- One unread low-stock alert per low live product, for a store without alerts.
WITH v AS (SELECT product_id, sum(coalesce(stock_qty, 0.0)) AS s FROM product_variants GROUP BY 1),
low AS (
    SELECT p.id, p.name, p.min_qty,
           CASE WHEN p.type = 'sizes' THEN coalesce(v.s, 0.0) ELSE coalesce(p.stock_qty, 0.0) END AS stock
    FROM products p LEFT JOIN v ON v.product_id = p.id
    WHERE NOT coalesce(p.deleted, false) AND p.min_qty IS NOT NULL
)
SELECT id AS product_id, 'low_stock' AS type, false AS read,
       'Low stock: ' || name || ' has ' || CAST(CAST(stock AS DECIMAL(18,2)) AS VARCHAR)
       || ' left (minimum ' || CAST(CAST(min_qty AS DECIMAL(18,2)) AS VARCHAR) || ')' AS message
FROM low WHERE stock <= min_qty
