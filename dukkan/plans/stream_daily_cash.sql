-- Daily count and signed USD net of live cash entries of the four types.
WITH e AS (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, type,
           coalesce(usd_amount, coalesce(amount_currency, amount)
                    * CASE WHEN rate_to_usd > 0 THEN rate_to_usd
                           WHEN currency_code IS NULL OR currency_code = 'USD' THEN 1.0 END) AS usd
    FROM cash_ledger
    WHERE NOT coalesce(deleted, false) AND type IN ('income', 'sale', 'withdrawal', 'purchase')
)
SELECT day, count(*) AS entries,
       coalesce(sum(CASE WHEN type IN ('income', 'sale') THEN usd ELSE -usd END), 0.0) AS net_usd
FROM e GROUP BY 1
