-- Linked cash entries resolved to their invoice or purchase.
WITH src AS (
    SELECT 'invoice' AS st, id AS sid, created_at AS sat FROM invoices
    UNION ALL
    SELECT 'purchase', purchase_id, min(created_at) FROM purchase_items GROUP BY purchase_id
)
SELECT l.id AS entry_id, l.source_type, l.source_id, s.sid IS NOT NULL AS resolved,
       s.sat AS source_created_at
FROM cash_ledger l LEFT JOIN src s ON s.st = l.source_type AND s.sid = l.source_id
WHERE l.source_type IS NOT NULL OR l.source_id IS NOT NULL
