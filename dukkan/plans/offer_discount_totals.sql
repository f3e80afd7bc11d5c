-- Per offer: lines and units discounted and the discount given in USD.
WITH lines AS (SELECT DISTINCT * FROM invoice_items),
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
)
SELECT u.offer_id, count(*) AS lines, CAST(sum(u.dq) AS DOUBLE) AS units,
       coalesce(sum((u.qty * u.unit_price - u.line_total)
                    * CASE WHEN i.rate_to_usd > 0 THEN i.rate_to_usd
                           WHEN i.id IS NOT NULL AND (i.currency_code IS NULL OR i.currency_code = 'USD') THEN 1.0 END), 0.0) AS discount_usd
FROM usage2 u LEFT JOIN invoices i ON i.id = u.invoice_id
WHERE u.dq > 0 GROUP BY 1
