-- Stock of live products with a minimum after all distinct sale and return movements.
WITH v AS (SELECT product_id, sum(coalesce(stock_qty, 0.0)) AS s FROM product_variants GROUP BY 1),
start AS (
    SELECT p.id, p.min_qty,
           CASE WHEN p.type = 'sizes' THEN coalesce(v.s, 0.0) ELSE coalesce(p.stock_qty, 0.0) END AS st
    FROM products p LEFT JOIN v ON v.product_id = p.id
    WHERE NOT coalesce(p.deleted, false) AND p.min_qty IS NOT NULL
), net AS (
    SELECT product_id, sum(CASE WHEN type = 'sale' THEN -qty ELSE qty END) AS n
    FROM (SELECT DISTINCT * FROM stock_movements) WHERE type IN ('sale', 'return') GROUP BY 1
)
SELECT s.id AS product_id, s.st + n.n AS stock, s.st + n.n <= s.min_qty AS low
FROM start s JOIN net n ON n.product_id = s.id
