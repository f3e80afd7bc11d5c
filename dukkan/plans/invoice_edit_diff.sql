-- Lines that differ between edited invoices and the version kept before the edit.
WITH edited AS (
    SELECT id, prev_snapshot::JSON AS kept FROM (
        SELECT *, row_number() OVER (PARTITION BY client_key ORDER BY server_updated_at, id) AS rn
        FROM invoices)
    WHERE (client_key IS NULL OR rn = 1) AND edited AND json_valid(prev_snapshot)),
old_lines AS (
    SELECT id AS invoice_id, unnest(from_json(kept->'items',
        '[{"id": "VARCHAR", "qty": "DOUBLE", "unit_price": "DOUBLE", "subtotal": "DOUBLE"}]')) AS l
    FROM edited WHERE json_type(kept->'items') = 'ARRAY'),
new_lines AS (
    SELECT DISTINCT invoice_id, id, qty, unit_price, subtotal FROM invoice_items
    WHERE invoice_id IN (SELECT id FROM edited WHERE json_type(kept->'items') = 'ARRAY')),
both_sides AS (
    SELECT coalesce(o.invoice_id, n.invoice_id) AS invoice_id, coalesce(o.l.id, n.id) AS line_id,
           CASE WHEN o.invoice_id IS NULL THEN 'added' WHEN n.invoice_id IS NULL THEN 'removed'
                WHEN o.l.qty IS DISTINCT FROM n.qty OR o.l.unit_price IS DISTINCT FROM n.unit_price
                     OR o.l.subtotal IS DISTINCT FROM n.subtotal THEN 'changed' END AS change,
           o.l.qty AS prev_qty, n.qty, o.l.unit_price AS prev_unit_price, n.unit_price,
           o.l.subtotal AS prev_subtotal, n.subtotal
    FROM old_lines o FULL JOIN new_lines n ON o.invoice_id = n.invoice_id AND o.l.id = n.id)
SELECT * FROM both_sides WHERE change IS NOT NULL
