-- Monthly USD totals of live cash entries per type, the net and unvalued entries.
WITH e AS (
    SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, type,
           coalesce(usd_amount, coalesce(amount_currency, amount)
             * CASE WHEN rate_to_usd > 0 THEN rate_to_usd
                    WHEN currency_code IS NULL OR currency_code = 'USD' THEN 1.0 END) AS usd
    FROM cash_ledger
    WHERE NOT coalesce(deleted, false) AND type IN ('income', 'sale', 'withdrawal', 'purchase')
), a AS (
    SELECT month,
           coalesce(sum(usd) FILTER (WHERE type = 'income'), 0.0) AS income,
           coalesce(sum(usd) FILTER (WHERE type = 'sale'), 0.0) AS sale,
           coalesce(sum(usd) FILTER (WHERE type = 'withdrawal'), 0.0) AS withdrawal,
           coalesce(sum(usd) FILTER (WHERE type = 'purchase'), 0.0) AS purchase,
           count(*) FILTER (WHERE usd IS NULL) AS unvalued
    FROM e GROUP BY 1
)
SELECT month, income, sale, withdrawal, purchase, income + sale - withdrawal - purchase AS net, unvalued
FROM a
