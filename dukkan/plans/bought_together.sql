-- Products found in a common basket, with how much more often than by chance.
WITH live AS (
    SELECT id FROM (
        SELECT id, deleted, client_key, row_number() OVER (
            PARTITION BY client_key ORDER BY server_updated_at, id) AS rn FROM invoices)
    WHERE (client_key IS NULL OR rn = 1) AND NOT coalesce(deleted, false)),
goods AS (
    SELECT DISTINCT invoice_id, product_id FROM invoice_items
    WHERE qty > 0 AND invoice_id IN (SELECT id FROM live)),
each AS (SELECT product_id, count(*) AS n FROM goods GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
    FROM goods a JOIN goods b ON a.invoice_id = b.invoice_id AND a.product_id < b.product_id
    GROUP BY ALL)
SELECT product_a, product_b, together, a.n AS baskets_a, b.n AS baskets_b,
       together * (SELECT count(DISTINCT invoice_id) FROM goods)::DOUBLE / (a.n * b.n) AS lift
FROM pairs JOIN each a ON a.product_id = product_a JOIN each b ON b.product_id = product_b
