-- Sales stored again under another client key or none.
WITH sales AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY client_key ORDER BY server_updated_at, id) AS rn
        FROM invoices)
    WHERE (client_key IS NULL OR rn = 1) AND NOT coalesce(deleted, false)),
lines AS (
    SELECT invoice_id, list_sort(list({p: product_id, v: variant_id, q: qty, u: unit_price})) AS goods
    FROM (SELECT DISTINCT id, invoice_id, product_id, variant_id, qty, unit_price FROM invoice_items)
    GROUP BY invoice_id),
grouped AS (
    SELECT s.id, total_amount, first_value(s.id) OVER (
        PARTITION BY created_at, customer_id, currency_code, total_amount, goods
        ORDER BY server_updated_at, s.id) AS original_id
    FROM sales s LEFT JOIN lines l ON l.invoice_id = s.id)
SELECT id AS repeat_id, original_id, total_amount FROM grouped WHERE id <> original_id
