-- Per table: rows read, distinct rows, distinct rows breaking a required-column or
-- allowed-value rule, and rows loaded.
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS rows_read,
       count(*) AS rows_distinct, count(*) FILTER (WHERE id IS NULL OR type IS NULL OR name IS NULL OR created_at IS NULL OR updated_at IS NULL OR deleted IS NULL OR (type IS NOT NULL AND type NOT IN ('sizes', 'weight', 'piece', 'mix'))) AS rows_quarantined,
       count(*) - count(*) FILTER (WHERE id IS NULL OR type IS NULL OR name IS NULL OR created_at IS NULL OR updated_at IS NULL OR deleted IS NULL OR (type IS NOT NULL AND type NOT IN ('sizes', 'weight', 'piece', 'mix'))) AS rows_loaded
FROM (SELECT DISTINCT * FROM products)
UNION ALL
SELECT 'product_variants' AS table_name, (SELECT count(*) FROM product_variants) AS rows_read,
       count(*) AS rows_distinct, count(*) FILTER (WHERE id IS NULL OR product_id IS NULL OR size IS NULL) AS rows_quarantined,
       count(*) - count(*) FILTER (WHERE id IS NULL OR product_id IS NULL OR size IS NULL) AS rows_loaded
FROM (SELECT DISTINCT * FROM product_variants)
UNION ALL
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_read,
       count(*) AS rows_distinct, count(*) FILTER (WHERE id IS NULL OR name IS NULL OR created_at IS NULL OR updated_at IS NULL) AS rows_quarantined,
       count(*) - count(*) FILTER (WHERE id IS NULL OR name IS NULL OR created_at IS NULL OR updated_at IS NULL) AS rows_loaded
FROM (SELECT DISTINCT * FROM customers)
UNION ALL
SELECT 'offers' AS table_name, (SELECT count(*) FROM offers) AS rows_read,
       count(*) AS rows_distinct, count(*) FILTER (WHERE id IS NULL OR product_id IS NULL OR qty IS NULL OR discount_type IS NULL OR discount_value IS NULL OR start_at IS NULL OR end_at IS NULL OR active IS NULL OR deleted IS NULL OR created_at IS NULL OR (discount_type IS NOT NULL AND discount_type NOT IN ('percent', 'fixed'))) AS rows_quarantined,
       count(*) - count(*) FILTER (WHERE id IS NULL OR product_id IS NULL OR qty IS NULL OR discount_type IS NULL OR discount_value IS NULL OR start_at IS NULL OR end_at IS NULL OR active IS NULL OR deleted IS NULL OR created_at IS NULL OR (discount_type IS NOT NULL AND discount_type NOT IN ('percent', 'fixed'))) AS rows_loaded
FROM (SELECT DISTINCT * FROM offers)
UNION ALL
SELECT 'purchase_items' AS table_name, (SELECT count(*) FROM purchase_items) AS rows_read,
       count(*) AS rows_distinct, count(*) FILTER (WHERE id IS NULL OR purchase_id IS NULL OR product_id IS NULL OR qty IS NULL OR unit_price_buy IS NULL OR created_at IS NULL) AS rows_quarantined,
       count(*) - count(*) FILTER (WHERE id IS NULL OR purchase_id IS NULL OR product_id IS NULL OR qty IS NULL OR unit_price_buy IS NULL OR created_at IS NULL) AS rows_loaded
FROM (SELECT DISTINCT * FROM purchase_items)
UNION ALL
SELECT 'invoices' AS table_name, (SELECT count(*) FROM invoices) AS rows_read,
       count(*) AS rows_distinct, count(*) FILTER (WHERE id IS NULL OR created_at IS NULL OR total_amount IS NULL OR is_archived IS NULL OR edited IS NULL OR deleted IS NULL OR server_updated_at IS NULL) AS rows_quarantined,
       count(*) - count(*) FILTER (WHERE id IS NULL OR created_at IS NULL OR total_amount IS NULL OR is_archived IS NULL OR edited IS NULL OR deleted IS NULL OR server_updated_at IS NULL) AS rows_loaded
FROM (SELECT DISTINCT * FROM invoices)
UNION ALL
SELECT 'invoice_items' AS table_name, (SELECT count(*) FROM invoice_items) AS rows_read,
       count(*) AS rows_distinct, count(*) FILTER (WHERE id IS NULL OR invoice_id IS NULL OR product_id IS NULL OR qty IS NULL OR unit_price IS NULL OR created_at IS NULL) AS rows_quarantined,
       count(*) - count(*) FILTER (WHERE id IS NULL OR invoice_id IS NULL OR product_id IS NULL OR qty IS NULL OR unit_price IS NULL OR created_at IS NULL) AS rows_loaded
FROM (SELECT DISTINCT * FROM invoice_items)
UNION ALL
SELECT 'stock_movements' AS table_name, (SELECT count(*) FROM stock_movements) AS rows_read,
       count(*) AS rows_distinct, count(*) FILTER (WHERE id IS NULL OR created_at IS NULL OR product_id IS NULL OR qty IS NULL OR type IS NULL OR (type IS NOT NULL AND type NOT IN ('sale', 'return'))) AS rows_quarantined,
       count(*) - count(*) FILTER (WHERE id IS NULL OR created_at IS NULL OR product_id IS NULL OR qty IS NULL OR type IS NULL OR (type IS NOT NULL AND type NOT IN ('sale', 'return'))) AS rows_loaded
FROM (SELECT DISTINCT * FROM stock_movements)
UNION ALL
SELECT 'cash_ledger' AS table_name, (SELECT count(*) FROM cash_ledger) AS rows_read,
       count(*) AS rows_distinct, count(*) FILTER (WHERE id IS NULL OR type IS NULL OR amount IS NULL OR created_at IS NULL OR (type IS NOT NULL AND type NOT IN ('income', 'withdrawal', 'purchase', 'sale'))) AS rows_quarantined,
       count(*) - count(*) FILTER (WHERE id IS NULL OR type IS NULL OR amount IS NULL OR created_at IS NULL OR (type IS NOT NULL AND type NOT IN ('income', 'withdrawal', 'purchase', 'sale'))) AS rows_loaded
FROM (SELECT DISTINCT * FROM cash_ledger)
UNION ALL
SELECT 'debts' AS table_name, (SELECT count(*) FROM debts) AS rows_read,
       count(*) AS rows_distinct, count(*) FILTER (WHERE id IS NULL OR title IS NULL OR total_amount IS NULL OR paid_amount IS NULL OR currency IS NULL OR is_recurring IS NULL OR created_at IS NULL) AS rows_quarantined,
       count(*) - count(*) FILTER (WHERE id IS NULL OR title IS NULL OR total_amount IS NULL OR paid_amount IS NULL OR currency IS NULL OR is_recurring IS NULL OR created_at IS NULL) AS rows_loaded
FROM (SELECT DISTINCT * FROM debts)
UNION ALL
SELECT 'debt_payments' AS table_name, (SELECT count(*) FROM debt_payments) AS rows_read,
       count(*) AS rows_distinct, count(*) FILTER (WHERE id IS NULL OR debt_id IS NULL OR amount IS NULL OR payment_date IS NULL OR created_at IS NULL) AS rows_quarantined,
       count(*) - count(*) FILTER (WHERE id IS NULL OR debt_id IS NULL OR amount IS NULL OR payment_date IS NULL OR created_at IS NULL) AS rows_loaded
FROM (SELECT DISTINCT * FROM debt_payments)
UNION ALL
SELECT 'currency_rates' AS table_name, (SELECT count(*) FROM currency_rates) AS rows_read,
       count(*) AS rows_distinct, count(*) FILTER (WHERE code IS NULL OR rate IS NULL OR updated_at IS NULL) AS rows_quarantined,
       count(*) - count(*) FILTER (WHERE code IS NULL OR rate IS NULL OR updated_at IS NULL) AS rows_loaded
FROM (SELECT DISTINCT * FROM currency_rates)
