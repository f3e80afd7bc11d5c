-- Accepted live invoices whose movements or cash entries differ from their lines or total.
WITH live AS (
    SELECT id, total_amount FROM (
        SELECT id, total_amount, deleted, client_key, row_number() OVER (
            PARTITION BY client_key ORDER BY server_updated_at, id) AS rn FROM invoices)
    WHERE (client_key IS NULL OR rn = 1) AND NOT coalesce(deleted, false)),
lines AS (
    SELECT invoice_id, product_id, sum(qty) AS qty
    FROM (SELECT DISTINCT id, invoice_id, product_id, qty FROM invoice_items WHERE qty > 0)
    WHERE invoice_id IN (SELECT id FROM live) GROUP BY ALL),
moved AS (
    SELECT invoice_id, product_id, sum(qty) AS qty
    FROM (SELECT DISTINCT id, invoice_id, product_id, qty FROM stock_movements WHERE type = 'sale')
    WHERE invoice_id IN (SELECT id FROM live) GROUP BY ALL),
cash AS (
    SELECT source_id, sum(amount) AS amount FROM cash_ledger
    WHERE NOT coalesce(deleted, false) AND type = 'sale' AND source_type = 'invoice'
    GROUP BY source_id),
findings AS (
    SELECT coalesce(l.invoice_id, m.invoice_id) AS invoice_id, 'stock' AS finding,
           coalesce(l.product_id, m.product_id) AS product_id,
           coalesce(l.qty, 0)::DOUBLE AS expected, coalesce(m.qty, 0)::DOUBLE AS found
    FROM lines l FULL JOIN moved m ON l.invoice_id = m.invoice_id AND l.product_id = m.product_id
    UNION ALL
    SELECT id, 'cash', NULL, total_amount, coalesce(amount, 0)
    FROM live LEFT JOIN cash ON source_id = id)
SELECT * FROM findings WHERE abs(expected - found) > 0.005
