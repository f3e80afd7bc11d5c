-- Distinct lines of existing invoices, saved product name first, amount in invoice currency.
WITH lines AS (SELECT DISTINCT * FROM invoice_items)
SELECT l.id AS line_id, l.invoice_id, l.product_id, l.variant_id,
       coalesce(l.product_name, p.name) AS product_name, l.qty,
       coalesce(l.subtotal, l.qty * l.unit_price) AS amount,
       i.currency_code, i.created_at AS invoice_created_at
FROM lines l
JOIN invoices i ON i.id = l.invoice_id
LEFT JOIN products p ON p.id = l.product_id
