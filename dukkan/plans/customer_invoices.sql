-- Each customer's live invoices; customers without any get one row of NULLs.
SELECT c.id AS customer_id, c.name AS customer_name, i.id AS invoice_id, i.created_at,
       i.total_amount, i.currency_code
FROM customers c
LEFT JOIN (SELECT * FROM invoices WHERE NOT coalesce(deleted, false)) i ON i.customer_id = c.id
