-- Paid amount and status of each debt touched by the payment batch, in the debt's currency.
WITH valued AS (
    SELECT p.debt_id,
           coalesce(p.amount_in_debt,
                    CASE WHEN coalesce(p.currency_code, 'USD') = d.currency THEN p.amount END,
                    coalesce(p.usd_amount, CASE WHEN p.rate_to_usd > 0 THEN p.amount * p.rate_to_usd END)
                    / CASE WHEN (CASE WHEN d.currency = 'USD' THEN 1.0 ELSE r.rate END) > 0
                           THEN (CASE WHEN d.currency = 'USD' THEN 1.0 ELSE r.rate END) END) AS value
    FROM debt_payments p JOIN debts d ON d.id = p.debt_id
    LEFT JOIN currency_rates r ON r.code = d.currency
), per AS (SELECT debt_id, sum(coalesce(value, 0.0)) AS paid_amount FROM valued GROUP BY 1)
SELECT per.debt_id, per.paid_amount,
       CASE WHEN per.paid_amount >= d.total_amount THEN 'paid'
            WHEN per.paid_amount > 0 THEN 'partial' ELSE 'unpaid' END AS status
FROM per JOIN debts d ON d.id = per.debt_id
