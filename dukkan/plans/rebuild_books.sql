-- What the purchases and stored invoices add to headers, movements, cash and stock.
WITH arrived AS (
    SELECT purchase_id, CAST(date_trunc('month', timezone('UTC', min(created_at))) AS DATE) AS month,
           round(sum(qty::DECIMAL(18,4) * unit_price_buy::DECIMAL(18,4)), 2)::DOUBLE AS amount
    FROM purchase_items GROUP BY 1),
stored AS (
    SELECT id, total_amount, CAST(date_trunc('month', timezone('UTC', server_updated_at)) AS DATE) AS month
    FROM (SELECT *, row_number() OVER (PARTITION BY client_key ORDER BY server_updated_at, id) AS rn
          FROM invoices)
    WHERE client_key IS NULL OR rn = 1),
moved AS (
    SELECT DISTINCT l.id, s.month, l.product_id, l.qty
    FROM invoice_items l JOIN stored s ON s.id = l.invoice_id WHERE l.qty > 0),
stock AS (
    SELECT product_id, sum(qty::DECIMAL(18,4)) AS qty FROM (
        SELECT product_id, qty FROM purchase_items UNION ALL SELECT product_id, -qty FROM moved)
    GROUP BY 1)
SELECT 'purchases' AS table_name, purchase_id AS row_key, month, NULL AS product_id,
       NULL::DOUBLE AS qty, NULL::DOUBLE AS amount FROM arrived
UNION ALL SELECT 'stock_movements', id, month, product_id, qty, NULL FROM moved
UNION ALL SELECT 'cash_ledger', purchase_id, month, NULL, NULL, amount FROM arrived
UNION ALL SELECT 'cash_ledger', id, month, NULL, NULL, total_amount FROM stored
UNION ALL SELECT 'stock', product_id, NULL, NULL, qty::DOUBLE, NULL FROM stock
