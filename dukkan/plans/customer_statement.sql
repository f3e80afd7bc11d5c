-- Per customer: accepted live invoices, USD spend, first/last purchase, USD cash received.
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
inv AS (
    SELECT customer_id, count(*) AS invoices, min(created_at) AS first_at, max(created_at) AS last_at
    FROM live WHERE customer_id IS NOT NULL GROUP BY 1
), spend AS (
    SELECT i.customer_id, sum(coalesce(l.subtotal, l.qty * l.unit_price) * CASE WHEN i.rate_to_usd > 0 THEN i.rate_to_usd
                WHEN i.currency_code IS NULL OR i.currency_code = 'USD' THEN 1.0 END) AS spend
    FROM (SELECT DISTINCT * FROM invoice_items) l JOIN live i ON i.id = l.invoice_id
    WHERE i.customer_id IS NOT NULL GROUP BY 1
), cash AS (
    SELECT customer_id,
           sum(coalesce(usd_amount, coalesce(amount_currency, amount)
               * CASE WHEN rate_to_usd > 0 THEN rate_to_usd
                      WHEN currency_code IS NULL OR currency_code = 'USD' THEN 1.0 END)) AS cash_in
    FROM cash_ledger
    WHERE NOT coalesce(deleted, false) AND type IN ('sale', 'income') AND customer_id IS NOT NULL
    GROUP BY 1
)
SELECT c.id AS customer_id, coalesce(inv.invoices, 0) AS invoices, inv.first_at, inv.last_at,
       coalesce(spend.spend, 0.0) AS spend_usd, coalesce(cash.cash_in, 0.0) AS ledger_in_usd
FROM customers c
LEFT JOIN inv ON inv.customer_id = c.id
LEFT JOIN spend ON spend.customer_id = c.id
LEFT JOIN cash ON cash.customer_id = c.id
