-- Per product: sold, returned, returned share and returns without an invoice.
WITH moves AS (SELECT DISTINCT * FROM stock_movements WHERE type IN ('sale', 'return')),
a AS (SELECT product_id,
             coalesce(sum(qty) FILTER (WHERE type = 'sale'), 0.0) AS sold,
             coalesce(sum(qty) FILTER (WHERE type = 'return'), 0.0) AS returned,
             count(*) FILTER (WHERE type = 'return' AND invoice_id IS NULL) AS orphan_returns
      FROM moves GROUP BY 1)
SELECT product_id, sold, returned, CASE WHEN sold <> 0 THEN returned / sold END AS return_rate,
       orphan_returns
FROM a
