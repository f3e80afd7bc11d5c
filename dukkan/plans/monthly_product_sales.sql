-- Monthly quantity, distinct lines and USD revenue per product over accepted live invoices.
WITH accepted AS (
    SELECT * FROM invoices WHERE client_key IS NULL
    UNION ALL
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY client_key
                                     ORDER BY server_updated_at, id) AS rn
        FROM invoices WHERE client_key IS NOT NULL)
    WHERE rn = 1
), live AS (
    SELECT * FROM accepted WHERE NOT coalesce(deleted, false)
)
SELECT CAST(date_trunc('month', timezone('UTC', i.created_at)) AS DATE) AS month, l.product_id,
       sum(l.qty) AS qty, count(*) AS lines,
       coalesce(sum(coalesce(l.subtotal, l.qty * l.unit_price) * CASE WHEN i.rate_to_usd > 0 THEN i.rate_to_usd
                WHEN i.currency_code IS NULL OR i.currency_code = 'USD' THEN 1.0 END), 0.0) AS revenue_usd
FROM (SELECT DISTINCT * FROM invoice_items) l JOIN live i ON i.id = l.invoice_id
GROUP BY 1, 2
