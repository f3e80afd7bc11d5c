-- Invoices changed at or after the sync cursor.
SELECT id, client_key, server_updated_at, deleted
FROM invoices WHERE server_updated_at >= TIMESTAMPTZ '2025-10-01 00:00:00+00'
