-- The latest rate per currency code; on equal times the larger rate.
SELECT code, rate, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY updated_at DESC, rate DESC) AS rn
    FROM currency_rates)
WHERE rn = 1
