-- Sales posting of the whole invoice table into an empty store: per stored invoice
-- (first arrival per client key, every NULL-key row) its distinct lines, the total priced
-- with offers (lines above 0 units; others at list price), and the FIFO cost in USD and
-- uncosted quantity of its lines.
WITH keyed AS (
    SELECT *, row_number() OVER (PARTITION BY client_key ORDER BY server_updated_at, id) AS rn
    FROM invoices WHERE client_key IS NOT NULL
), stored AS (
    SELECT id FROM keyed WHERE rn = 1
    UNION ALL
    SELECT id FROM invoices WHERE client_key IS NULL
), stored_items AS (
    SELECT DISTINCT l.* FROM invoice_items l JOIN stored s ON s.id = l.invoice_id
),
lines AS (SELECT * FROM stored_items),
elig AS (
    SELECT l.id AS line_id, o.id AS offer_id,
           row_number() OVER (PARTITION BY l.id ORDER BY (o.variant_id IS NOT NULL) DESC,
                                                        o.start_at DESC, o.id) AS rn
    FROM lines l JOIN offers o
      ON o.product_id = l.product_id AND (o.variant_id IS NULL OR o.variant_id = l.variant_id)
     AND o.active AND NOT o.deleted AND o.discount_type IN ('percent', 'fixed')
     AND o.start_at <= l.created_at AND l.created_at < o.end_at
), won AS (
    SELECT l.*, o.id AS offer_id, o.qty AS offer_qty, o.discount_type, o.discount_value
    FROM lines l LEFT JOIN elig e ON e.line_id = l.id AND e.rn = 1
    LEFT JOIN offers o ON o.id = e.offer_id
), usage AS (
    SELECT *,
           CASE WHEN offer_id IS NULL THEN 0 ELSE
             least(CAST(qty AS DECIMAL(18,4)),
                   greatest(CAST(offer_qty AS DECIMAL(18,4)) - coalesce(sum(CAST(qty AS DECIMAL(18,4))) OVER (
                       PARTITION BY offer_id ORDER BY created_at, id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0)) END AS dq,
           greatest(CASE discount_type WHEN 'percent' THEN unit_price * (1 - discount_value / 100)
                                       WHEN 'fixed' THEN unit_price - discount_value END, 0.0) AS dprice
    FROM won WHERE qty > 0
), usage2 AS (
    SELECT *, CASE WHEN offer_id IS NULL THEN qty * unit_price
                   ELSE CAST(dq AS DOUBLE) * dprice + (qty - CAST(dq AS DOUBLE)) * unit_price END AS line_total
    FROM usage
),
lots AS (
    SELECT id, product_id, variant_id, unit_price_buy, CAST(qty AS DECIMAL(18,4)) AS q,
           sum(CAST(qty AS DECIMAL(18,4))) OVER (PARTITION BY product_id, variant_id
                                                 ORDER BY created_at, id) AS e
    FROM purchase_items WHERE qty > 0
), sales AS (
    SELECT id, product_id, variant_id, CAST(qty AS DECIMAL(18,4)) AS q,
           sum(CAST(qty AS DECIMAL(18,4))) OVER (PARTITION BY product_id, variant_id
                                                 ORDER BY created_at, id) AS e
    FROM stored_items WHERE qty > 0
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
),
priced AS (
    SELECT invoice_id, line_total FROM usage2
    UNION ALL
    SELECT invoice_id, qty * unit_price FROM stored_items WHERE NOT (qty > 0)
), totals AS (
    SELECT invoice_id, count(*) AS line_count, sum(line_total) AS priced_total FROM priced GROUP BY 1
), cost AS (
    SELECT l.invoice_id,
           sum(CAST(p.qty AS DOUBLE) * p.unit_cost) FILTER (WHERE p.lot_id IS NOT NULL) AS cost_usd,
           sum(CAST(p.qty AS DOUBLE)) FILTER (WHERE p.lot_id IS NULL) AS uncosted
    FROM pieces p JOIN stored_items l ON l.id = p.line_id
    WHERE p.qty > 0 GROUP BY 1
)
SELECT s.id AS invoice_id, coalesce(t.line_count, 0) AS line_count,
       coalesce(t.priced_total, 0.0) AS priced_total, coalesce(c.cost_usd, 0.0) AS cost_usd,
       coalesce(c.uncosted, 0.0) AS uncosted_qty
FROM stored s LEFT JOIN totals t ON t.invoice_id = s.id LEFT JOIN cost c ON c.invoice_id = s.id
