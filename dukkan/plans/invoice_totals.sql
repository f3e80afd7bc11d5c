-- Exact line totals per invoice (4-place decimals, rounded once to 2 places) and the gap.
WITH lines AS (SELECT DISTINCT * FROM invoice_items),
sums AS (
    SELECT invoice_id,
           sum(CAST(coalesce(subtotal, qty * unit_price) AS DECIMAL(18,4))) AS total,
           count(*) AS line_count
    FROM lines GROUP BY invoice_id
)
SELECT i.id AS invoice_id, i.total_amount,
       CAST(round(coalesce(s.total, 0), 2) AS DOUBLE) AS lines_total,
       CAST(round(CAST(i.total_amount AS DECIMAL(18,4)) - coalesce(s.total, 0), 2) AS DOUBLE) AS gap,
       coalesce(s.line_count, 0) AS line_count
FROM invoices i LEFT JOIN sums s ON s.invoice_id = i.id
