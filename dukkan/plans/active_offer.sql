-- The offer in force for each distinct line: size match, then latest start, then smallest id.
WITH lines AS (SELECT DISTINCT * FROM invoice_items),
elig AS (
    SELECT l.id AS line_id, o.id AS offer_id,
           row_number() OVER (PARTITION BY l.id ORDER BY (o.variant_id IS NOT NULL) DESC,
                                                        o.start_at DESC, o.id) AS rn
    FROM lines l JOIN offers o
      ON o.product_id = l.product_id AND (o.variant_id IS NULL OR o.variant_id = l.variant_id)
     AND o.active AND NOT o.deleted AND o.discount_type IN ('percent', 'fixed')
     AND o.start_at <= l.created_at AND l.created_at < o.end_at
)
SELECT l.id AS line_id, e.offer_id FROM lines l LEFT JOIN elig e ON e.line_id = l.id AND e.rn = 1
