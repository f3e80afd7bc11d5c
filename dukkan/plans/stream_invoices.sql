-- Stored invoices: first arrival of each non-NULL client key plus every NULL-key row.
SELECT id, client_key, created_at, total_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY client_key ORDER BY server_updated_at, id) AS rn
    FROM invoices WHERE client_key IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT id, client_key, created_at, total_amount FROM invoices WHERE client_key IS NULL
