-- Returns applied to their invoice's lines of the same product, latest line first.
WITH r AS (
    SELECT id, invoice_id, product_id, CAST(qty AS DECIMAL(18,4)) AS q,
           sum(CAST(qty AS DECIMAL(18,4))) OVER (PARTITION BY invoice_id, product_id
                                                 ORDER BY created_at, id) AS e
    FROM (SELECT DISTINCT * FROM stock_movements)
    WHERE type = 'return' AND invoice_id IS NOT NULL AND qty > 0
), l AS (
    SELECT id, invoice_id, product_id, CAST(qty AS DECIMAL(18,4)) AS q,
           sum(CAST(qty AS DECIMAL(18,4))) OVER (PARTITION BY invoice_id, product_id
                                                 ORDER BY created_at DESC, id DESC) AS e
    FROM (SELECT DISTINCT * FROM invoice_items) WHERE qty > 0
), tot AS (SELECT invoice_id, product_id, max(e) AS total FROM l GROUP BY ALL)
SELECT r.id AS return_id, l.id AS line_id,
       CAST(least(l.e, r.e) - greatest(l.e - l.q, r.e - r.q) AS DOUBLE) AS qty
FROM r JOIN l ON l.invoice_id = r.invoice_id AND l.product_id = r.product_id
 AND l.e - l.q < r.e AND r.e - r.q < l.e
UNION ALL
SELECT r.id, NULL, CAST(r.e - greatest(r.e - r.q, coalesce(t.total, 0)) AS DOUBLE)
FROM r LEFT JOIN tot t ON t.invoice_id = r.invoice_id AND t.product_id = r.product_id
WHERE r.e > coalesce(t.total, 0)
