-- Daily accepted live invoices, quantity and USD revenue.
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
priced AS (
    SELECT CAST(timezone('UTC', i.created_at) AS DATE) AS day, l.qty,
           coalesce(l.subtotal, l.qty * l.unit_price) * CASE WHEN i.rate_to_usd > 0 THEN i.rate_to_usd
                WHEN i.currency_code IS NULL OR i.currency_code = 'USD' THEN 1.0 END AS usd
    FROM (SELECT DISTINCT * FROM invoice_items) l JOIN live i ON i.id = l.invoice_id
), per_day AS (
    SELECT day, sum(qty) AS qty, sum(usd) AS revenue, count(*) FILTER (WHERE usd IS NULL) AS unpriced
    FROM priced GROUP BY day
)
SELECT d.day, d.invoices, coalesce(p.qty, 0.0) AS qty, coalesce(p.revenue, 0.0) AS revenue_usd,
       coalesce(p.unpriced, 0) AS unpriced_lines
FROM (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS invoices
      FROM live GROUP BY 1) d
LEFT JOIN per_day p ON p.day = d.day
