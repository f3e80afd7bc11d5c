-- FIFO pieces by interval overlap of cumulative lot and sale quantities per queue.
WITH lots AS (
    SELECT id, product_id, variant_id, unit_price_buy, CAST(qty AS DECIMAL(18,4)) AS q,
           sum(CAST(qty AS DECIMAL(18,4))) OVER (PARTITION BY product_id, variant_id
                                                 ORDER BY created_at, id) AS e
    FROM purchase_items WHERE qty > 0
), sales AS (
    SELECT id, product_id, variant_id, CAST(qty AS DECIMAL(18,4)) AS q,
           sum(CAST(qty AS DECIMAL(18,4))) OVER (PARTITION BY product_id, variant_id
                                                 ORDER BY created_at, id) AS e
    FROM (SELECT DISTINCT * FROM invoice_items) WHERE qty > 0
), tot AS (
    SELECT product_id, variant_id, max(e) AS total FROM lots GROUP BY ALL
), pieces AS (
    SELECT s.id AS line_id, l.id AS lot_id, s.product_id,
           least(l.e, s.e) - greatest(l.e - l.q, s.e - s.q) AS qty, l.unit_price_buy AS unit_cost
    FROM sales s JOIN lots l
      ON l.product_id = s.product_id AND l.variant_id IS NOT DISTINCT FROM s.variant_id
     AND l.e - l.q < s.e AND s.e - s.q < l.e
    UNION ALL
    SELECT s.id, NULL, s.product_id, s.e - greatest(s.e - s.q, coalesce(t.total, 0)), NULL
    FROM sales s LEFT JOIN tot t
      ON t.product_id = s.product_id AND t.variant_id IS NOT DISTINCT FROM s.variant_id
    WHERE s.e > coalesce(t.total, 0)
)
SELECT line_id, lot_id, CAST(qty AS DOUBLE) AS qty, unit_cost FROM pieces WHERE qty > 0
