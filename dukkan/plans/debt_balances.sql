-- Paid, remaining and status of every debt, payments valued in the debt's currency.
WITH valued AS (
    SELECT p.debt_id,
           coalesce(p.amount_in_debt,
                    CASE WHEN coalesce(p.currency_code, 'USD') = d.currency THEN p.amount END,
                    coalesce(p.usd_amount, CASE WHEN p.rate_to_usd > 0 THEN p.amount * p.rate_to_usd END)
                    / CASE WHEN (CASE WHEN d.currency = 'USD' THEN 1.0 ELSE r.rate END) > 0
                           THEN (CASE WHEN d.currency = 'USD' THEN 1.0 ELSE r.rate END) END) AS value
    FROM debt_payments p JOIN debts d ON d.id = p.debt_id
    LEFT JOIN currency_rates r ON r.code = d.currency
), per AS (
    SELECT debt_id, sum(value) AS paid, count(*) FILTER (WHERE value IS NULL) AS unvalued
    FROM valued GROUP BY 1
), bal AS (
    SELECT d.id AS debt_id, d.currency, d.total_amount, coalesce(per.paid, 0.0) AS paid,
           greatest(d.total_amount - coalesce(per.paid, 0.0), 0.0) AS remaining,
           coalesce(per.unvalued, 0) AS unvalued, d.due_date, d.paid_amount
    FROM debts d LEFT JOIN per ON per.debt_id = d.id
)
SELECT debt_id, currency, total_amount, paid, remaining,
       CASE WHEN remaining = 0 THEN 'paid' WHEN paid > 0 THEN 'partial' ELSE 'unpaid' END AS status,
       unvalued
FROM bal
