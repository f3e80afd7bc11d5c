-- Per product: quantity, USD revenue, FIFO cost, margin and uncosted quantity.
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
),
cost AS (
    SELECT product_id,
           sum(CAST(qty AS DOUBLE) * unit_cost) FILTER (WHERE lot_id IS NOT NULL) AS cost_usd,
           sum(qty) FILTER (WHERE lot_id IS NULL) AS uncosted
    FROM pieces WHERE qty > 0 GROUP BY 1
), rev AS (
    SELECT l.product_id, sum(l.qty) AS qty,
           sum(coalesce(l.subtotal, l.qty * l.unit_price)
               * CASE WHEN i.rate_to_usd > 0 THEN i.rate_to_usd
                      WHEN i.id IS NOT NULL AND (i.currency_code IS NULL OR i.currency_code = 'USD') THEN 1.0 END) AS revenue
    FROM (SELECT DISTINCT * FROM invoice_items) l LEFT JOIN invoices i ON i.id = l.invoice_id
    WHERE l.qty > 0 GROUP BY 1
)
SELECT r.product_id, r.qty, coalesce(r.revenue, 0.0) AS revenue_usd,
       coalesce(c.cost_usd, 0.0) AS cost_usd,
       coalesce(r.revenue, 0.0) - coalesce(c.cost_usd, 0.0) AS margin_usd,
       coalesce(CAST(c.uncosted AS DOUBLE), 0.0) AS uncosted_qty
FROM rev r LEFT JOIN cost c ON c.product_id = r.product_id
