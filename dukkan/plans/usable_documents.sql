-- Debt payments whose document link is neither NULL nor empty.
SELECT id AS payment_id, debt_id, document_url FROM debt_payments
WHERE document_url IS NOT NULL AND document_url <> ''
