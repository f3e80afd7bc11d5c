-- Products in classes A, B and C by their share of total USD revenue.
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
),
monthly AS (
    SELECT CAST(date_trunc('month', timezone('UTC', i.created_at)) AS DATE) AS month, l.product_id,
           coalesce(sum(coalesce(l.subtotal, l.qty * l.unit_price) * CASE WHEN i.rate_to_usd > 0 THEN i.rate_to_usd
                WHEN i.currency_code IS NULL OR i.currency_code = 'USD' THEN 1.0 END), 0.0) AS revenue_usd
    FROM (SELECT DISTINCT * FROM invoice_items) l JOIN live i ON i.id = l.invoice_id
    GROUP BY 1, 2
), totals AS (SELECT product_id, sum(revenue_usd) AS revenue_usd FROM monthly GROUP BY 1),
ranked AS (
    SELECT product_id, revenue_usd,
           coalesce(sum(revenue_usd) OVER (ORDER BY revenue_usd DESC, product_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0)
           / (SELECT sum(revenue_usd) FROM totals) AS share_before
    FROM totals
)
SELECT product_id, revenue_usd, share_before,
       CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS class
FROM ranked
