-- Accepted live invoice totals restated in EUR at current rates.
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
SELECT i.id AS invoice_id, i.currency_code, i.total_amount,
       i.total_amount
       * CASE WHEN i.currency_code IS NULL OR i.currency_code = 'USD' THEN 1.0
              WHEN r.rate > 0 THEN r.rate END
       / (SELECT CASE WHEN max(rate) > 0 THEN max(rate) END FROM currency_rates WHERE code = 'EUR')
       AS amount_target
FROM live i LEFT JOIN currency_rates r ON r.code = i.currency_code
