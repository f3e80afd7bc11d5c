-- Invoices stored from an upload into an empty store: first arrival per client key plus
-- every NULL-key row, stamped with the run time, with their distinct line counts.
WITH keyed AS (
    SELECT *, row_number() OVER (PARTITION BY client_key ORDER BY server_updated_at, id) AS rn
    FROM invoices WHERE client_key IS NOT NULL
), stored AS (
    SELECT id, client_key, created_at, total_amount FROM keyed WHERE rn = 1
    UNION ALL
    SELECT id, client_key, created_at, total_amount FROM invoices WHERE client_key IS NULL
), lines AS (SELECT invoice_id, count(DISTINCT id) AS n FROM invoice_items GROUP BY 1)
SELECT s.id, s.client_key, s.created_at, s.total_amount, coalesce(l.n, 0) AS line_count,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS server_updated_at
FROM stored s LEFT JOIN lines l ON l.invoice_id = s.id
