-- Live piece products in stock with an offer shown on 2025-07-01.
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
),
used AS (SELECT offer_id, sum(dq) AS used FROM usage2
         WHERE offer_id IS NOT NULL AND created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' GROUP BY 1),
shown AS (
    SELECT product_id, id AS offer_id,
           row_number() OVER (PARTITION BY product_id ORDER BY start_at DESC, id) AS rn
    FROM offers o LEFT JOIN used u ON u.offer_id = o.id
    WHERE active AND NOT deleted AND discount_type IN ('percent', 'fixed')
      AND start_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND TIMESTAMPTZ '2025-07-01 00:00:00+00' < end_at
      AND CAST(qty AS DECIMAL(18,4)) - coalesce(u.used, 0) > 0
), v AS (
    SELECT product_id, min(price_sell) AS pmin, max(price_sell) AS pmax,
           sum(coalesce(stock_qty, 0.0)) AS stock FROM product_variants GROUP BY 1
), p AS (
    SELECT p.*, v.pmin, v.pmax,
           CASE WHEN p.type = 'sizes' THEN coalesce(v.stock, 0.0) ELSE coalesce(p.stock_qty, 0.0) END AS st
    FROM products p LEFT JOIN v ON v.product_id = p.id WHERE NOT coalesce(p.deleted, false)
)
SELECT p.id AS product_id, p.name
FROM p JOIN shown s ON s.product_id = p.id AND s.rn = 1
WHERE p.type = 'piece' AND p.st > 0
