-- Each distinct movement with its invoice, if found.
SELECT m.id AS movement_id, m.type, m.product_id, m.qty, m.invoice_id, m.purchase_id,
       i.id IS NOT NULL AS invoice_found, i.created_at AS invoice_created_at, i.customer_id,
       i.deleted AS invoice_deleted,
       epoch_us(m.created_at) - epoch_us(i.created_at) AS lag_us
FROM (SELECT DISTINCT * FROM stock_movements) m LEFT JOIN invoices i ON i.id = m.invoice_id
