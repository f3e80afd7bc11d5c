-- USD balance after each live cash entry in (created_at, id) order.
WITH e AS (
    SELECT id, created_at,
           coalesce(CASE WHEN type IN ('income', 'sale') THEN coalesce(usd_amount, coalesce(amount_currency, amount)
             * CASE WHEN rate_to_usd > 0 THEN rate_to_usd
                    WHEN currency_code IS NULL OR currency_code = 'USD' THEN 1.0 END)
                         WHEN type IN ('withdrawal', 'purchase') THEN -(coalesce(usd_amount, coalesce(amount_currency, amount)
             * CASE WHEN rate_to_usd > 0 THEN rate_to_usd
                    WHEN currency_code IS NULL OR currency_code = 'USD' THEN 1.0 END))
                         ELSE 0.0 END, 0.0) AS delta
    FROM cash_ledger WHERE NOT coalesce(deleted, false)
)
SELECT id AS entry_id, created_at, delta,
       sum(delta) OVER (ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
FROM e
