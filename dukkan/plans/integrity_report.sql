-- Every violation of required columns, allowed values, unique keys and foreign keys.
SELECT DISTINCT * FROM (
SELECT 'products', 'not_null', 'id', CAST(id AS VARCHAR) FROM products WHERE id IS NULL
UNION ALL
SELECT 'products', 'not_null', 'type', CAST(id AS VARCHAR) FROM products WHERE type IS NULL
UNION ALL
SELECT 'products', 'not_null', 'name', CAST(id AS VARCHAR) FROM products WHERE name IS NULL
UNION ALL
SELECT 'products', 'not_null', 'created_at', CAST(id AS VARCHAR) FROM products WHERE created_at IS NULL
UNION ALL
SELECT 'products', 'not_null', 'updated_at', CAST(id AS VARCHAR) FROM products WHERE updated_at IS NULL
UNION ALL
SELECT 'products', 'not_null', 'deleted', CAST(id AS VARCHAR) FROM products WHERE deleted IS NULL
UNION ALL
SELECT 'products', 'domain', 'type', CAST(id AS VARCHAR) FROM products WHERE type IS NOT NULL AND type NOT IN ('sizes', 'weight', 'piece', 'mix')
UNION ALL
SELECT 'products', 'unique', 'id', CAST(id AS VARCHAR) FROM products WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'products', 'unique', 'qr', CAST(qr AS VARCHAR) FROM products WHERE qr IS NOT NULL GROUP BY qr HAVING count(*) > 1
UNION ALL
SELECT 'product_variants', 'not_null', 'id', CAST(id AS VARCHAR) FROM product_variants WHERE id IS NULL
UNION ALL
SELECT 'product_variants', 'not_null', 'product_id', CAST(id AS VARCHAR) FROM product_variants WHERE product_id IS NULL
UNION ALL
SELECT 'product_variants', 'not_null', 'size', CAST(id AS VARCHAR) FROM product_variants WHERE size IS NULL
UNION ALL
SELECT 'product_variants', 'unique', 'id', CAST(id AS VARCHAR) FROM product_variants WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'customers', 'not_null', 'id', CAST(id AS VARCHAR) FROM customers WHERE id IS NULL
UNION ALL
SELECT 'customers', 'not_null', 'name', CAST(id AS VARCHAR) FROM customers WHERE name IS NULL
UNION ALL
SELECT 'customers', 'not_null', 'created_at', CAST(id AS VARCHAR) FROM customers WHERE created_at IS NULL
UNION ALL
SELECT 'customers', 'not_null', 'updated_at', CAST(id AS VARCHAR) FROM customers WHERE updated_at IS NULL
UNION ALL
SELECT 'customers', 'unique', 'id', CAST(id AS VARCHAR) FROM customers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'offers', 'not_null', 'id', CAST(id AS VARCHAR) FROM offers WHERE id IS NULL
UNION ALL
SELECT 'offers', 'not_null', 'product_id', CAST(id AS VARCHAR) FROM offers WHERE product_id IS NULL
UNION ALL
SELECT 'offers', 'not_null', 'qty', CAST(id AS VARCHAR) FROM offers WHERE qty IS NULL
UNION ALL
SELECT 'offers', 'not_null', 'discount_type', CAST(id AS VARCHAR) FROM offers WHERE discount_type IS NULL
UNION ALL
SELECT 'offers', 'not_null', 'discount_value', CAST(id AS VARCHAR) FROM offers WHERE discount_value IS NULL
UNION ALL
SELECT 'offers', 'not_null', 'start_at', CAST(id AS VARCHAR) FROM offers WHERE start_at IS NULL
UNION ALL
SELECT 'offers', 'not_null', 'end_at', CAST(id AS VARCHAR) FROM offers WHERE end_at IS NULL
UNION ALL
SELECT 'offers', 'not_null', 'active', CAST(id AS VARCHAR) FROM offers WHERE active IS NULL
UNION ALL
SELECT 'offers', 'not_null', 'deleted', CAST(id AS VARCHAR) FROM offers WHERE deleted IS NULL
UNION ALL
SELECT 'offers', 'not_null', 'created_at', CAST(id AS VARCHAR) FROM offers WHERE created_at IS NULL
UNION ALL
SELECT 'offers', 'domain', 'discount_type', CAST(id AS VARCHAR) FROM offers WHERE discount_type IS NOT NULL AND discount_type NOT IN ('percent', 'fixed')
UNION ALL
SELECT 'offers', 'unique', 'id', CAST(id AS VARCHAR) FROM offers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'purchase_items', 'not_null', 'id', CAST(id AS VARCHAR) FROM purchase_items WHERE id IS NULL
UNION ALL
SELECT 'purchase_items', 'not_null', 'purchase_id', CAST(id AS VARCHAR) FROM purchase_items WHERE purchase_id IS NULL
UNION ALL
SELECT 'purchase_items', 'not_null', 'product_id', CAST(id AS VARCHAR) FROM purchase_items WHERE product_id IS NULL
UNION ALL
SELECT 'purchase_items', 'not_null', 'qty', CAST(id AS VARCHAR) FROM purchase_items WHERE qty IS NULL
UNION ALL
SELECT 'purchase_items', 'not_null', 'unit_price_buy', CAST(id AS VARCHAR) FROM purchase_items WHERE unit_price_buy IS NULL
UNION ALL
SELECT 'purchase_items', 'not_null', 'created_at', CAST(id AS VARCHAR) FROM purchase_items WHERE created_at IS NULL
UNION ALL
SELECT 'purchase_items', 'unique', 'id', CAST(id AS VARCHAR) FROM purchase_items WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'invoices', 'not_null', 'id', CAST(id AS VARCHAR) FROM invoices WHERE id IS NULL
UNION ALL
SELECT 'invoices', 'not_null', 'created_at', CAST(id AS VARCHAR) FROM invoices WHERE created_at IS NULL
UNION ALL
SELECT 'invoices', 'not_null', 'total_amount', CAST(id AS VARCHAR) FROM invoices WHERE total_amount IS NULL
UNION ALL
SELECT 'invoices', 'not_null', 'is_archived', CAST(id AS VARCHAR) FROM invoices WHERE is_archived IS NULL
UNION ALL
SELECT 'invoices', 'not_null', 'edited', CAST(id AS VARCHAR) FROM invoices WHERE edited IS NULL
UNION ALL
SELECT 'invoices', 'not_null', 'deleted', CAST(id AS VARCHAR) FROM invoices WHERE deleted IS NULL
UNION ALL
SELECT 'invoices', 'not_null', 'server_updated_at', CAST(id AS VARCHAR) FROM invoices WHERE server_updated_at IS NULL
UNION ALL
SELECT 'invoices', 'unique', 'id', CAST(id AS VARCHAR) FROM invoices WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'invoices', 'unique', 'client_key', CAST(client_key AS VARCHAR) FROM invoices WHERE client_key IS NOT NULL GROUP BY client_key HAVING count(*) > 1
UNION ALL
SELECT 'invoice_items', 'not_null', 'id', CAST(id AS VARCHAR) FROM invoice_items WHERE id IS NULL
UNION ALL
SELECT 'invoice_items', 'not_null', 'invoice_id', CAST(id AS VARCHAR) FROM invoice_items WHERE invoice_id IS NULL
UNION ALL
SELECT 'invoice_items', 'not_null', 'product_id', CAST(id AS VARCHAR) FROM invoice_items WHERE product_id IS NULL
UNION ALL
SELECT 'invoice_items', 'not_null', 'qty', CAST(id AS VARCHAR) FROM invoice_items WHERE qty IS NULL
UNION ALL
SELECT 'invoice_items', 'not_null', 'unit_price', CAST(id AS VARCHAR) FROM invoice_items WHERE unit_price IS NULL
UNION ALL
SELECT 'invoice_items', 'not_null', 'created_at', CAST(id AS VARCHAR) FROM invoice_items WHERE created_at IS NULL
UNION ALL
SELECT 'invoice_items', 'unique', 'id', CAST(id AS VARCHAR) FROM invoice_items WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'stock_movements', 'not_null', 'id', CAST(id AS VARCHAR) FROM stock_movements WHERE id IS NULL
UNION ALL
SELECT 'stock_movements', 'not_null', 'created_at', CAST(id AS VARCHAR) FROM stock_movements WHERE created_at IS NULL
UNION ALL
SELECT 'stock_movements', 'not_null', 'product_id', CAST(id AS VARCHAR) FROM stock_movements WHERE product_id IS NULL
UNION ALL
SELECT 'stock_movements', 'not_null', 'qty', CAST(id AS VARCHAR) FROM stock_movements WHERE qty IS NULL
UNION ALL
SELECT 'stock_movements', 'not_null', 'type', CAST(id AS VARCHAR) FROM stock_movements WHERE type IS NULL
UNION ALL
SELECT 'stock_movements', 'domain', 'type', CAST(id AS VARCHAR) FROM stock_movements WHERE type IS NOT NULL AND type NOT IN ('sale', 'return')
UNION ALL
SELECT 'stock_movements', 'unique', 'id', CAST(id AS VARCHAR) FROM stock_movements WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'cash_ledger', 'not_null', 'id', CAST(id AS VARCHAR) FROM cash_ledger WHERE id IS NULL
UNION ALL
SELECT 'cash_ledger', 'not_null', 'type', CAST(id AS VARCHAR) FROM cash_ledger WHERE type IS NULL
UNION ALL
SELECT 'cash_ledger', 'not_null', 'amount', CAST(id AS VARCHAR) FROM cash_ledger WHERE amount IS NULL
UNION ALL
SELECT 'cash_ledger', 'not_null', 'created_at', CAST(id AS VARCHAR) FROM cash_ledger WHERE created_at IS NULL
UNION ALL
SELECT 'cash_ledger', 'domain', 'type', CAST(id AS VARCHAR) FROM cash_ledger WHERE type IS NOT NULL AND type NOT IN ('income', 'withdrawal', 'purchase', 'sale')
UNION ALL
SELECT 'cash_ledger', 'unique', 'id', CAST(id AS VARCHAR) FROM cash_ledger WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'debts', 'not_null', 'id', CAST(id AS VARCHAR) FROM debts WHERE id IS NULL
UNION ALL
SELECT 'debts', 'not_null', 'title', CAST(id AS VARCHAR) FROM debts WHERE title IS NULL
UNION ALL
SELECT 'debts', 'not_null', 'total_amount', CAST(id AS VARCHAR) FROM debts WHERE total_amount IS NULL
UNION ALL
SELECT 'debts', 'not_null', 'paid_amount', CAST(id AS VARCHAR) FROM debts WHERE paid_amount IS NULL
UNION ALL
SELECT 'debts', 'not_null', 'currency', CAST(id AS VARCHAR) FROM debts WHERE currency IS NULL
UNION ALL
SELECT 'debts', 'not_null', 'is_recurring', CAST(id AS VARCHAR) FROM debts WHERE is_recurring IS NULL
UNION ALL
SELECT 'debts', 'not_null', 'created_at', CAST(id AS VARCHAR) FROM debts WHERE created_at IS NULL
UNION ALL
SELECT 'debts', 'unique', 'id', CAST(id AS VARCHAR) FROM debts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'debt_payments', 'not_null', 'id', CAST(id AS VARCHAR) FROM debt_payments WHERE id IS NULL
UNION ALL
SELECT 'debt_payments', 'not_null', 'debt_id', CAST(id AS VARCHAR) FROM debt_payments WHERE debt_id IS NULL
UNION ALL
SELECT 'debt_payments', 'not_null', 'amount', CAST(id AS VARCHAR) FROM debt_payments WHERE amount IS NULL
UNION ALL
SELECT 'debt_payments', 'not_null', 'payment_date', CAST(id AS VARCHAR) FROM debt_payments WHERE payment_date IS NULL
UNION ALL
SELECT 'debt_payments', 'not_null', 'created_at', CAST(id AS VARCHAR) FROM debt_payments WHERE created_at IS NULL
UNION ALL
SELECT 'debt_payments', 'unique', 'id', CAST(id AS VARCHAR) FROM debt_payments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'currency_rates', 'not_null', 'code', CAST(code AS VARCHAR) FROM currency_rates WHERE code IS NULL
UNION ALL
SELECT 'currency_rates', 'not_null', 'rate', CAST(code AS VARCHAR) FROM currency_rates WHERE rate IS NULL
UNION ALL
SELECT 'currency_rates', 'not_null', 'updated_at', CAST(code AS VARCHAR) FROM currency_rates WHERE updated_at IS NULL
UNION ALL
SELECT 'currency_rates', 'unique', 'code', CAST(code AS VARCHAR) FROM currency_rates WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'product_variants', 'foreign_key', 'product_id', CAST(c.id AS VARCHAR) FROM product_variants c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = c.product_id)
UNION ALL
SELECT 'offers', 'foreign_key', 'product_id', CAST(c.id AS VARCHAR) FROM offers c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = c.product_id)
UNION ALL
SELECT 'purchase_items', 'foreign_key', 'product_id', CAST(c.id AS VARCHAR) FROM purchase_items c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = c.product_id)
UNION ALL
SELECT 'invoice_items', 'foreign_key', 'product_id', CAST(c.id AS VARCHAR) FROM invoice_items c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = c.product_id)
UNION ALL
SELECT 'stock_movements', 'foreign_key', 'product_id', CAST(c.id AS VARCHAR) FROM stock_movements c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = c.product_id)
UNION ALL
SELECT 'offers', 'foreign_key', 'variant_id', CAST(c.id AS VARCHAR) FROM offers c WHERE c.variant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_variants p WHERE p.id = c.variant_id)
UNION ALL
SELECT 'purchase_items', 'foreign_key', 'variant_id', CAST(c.id AS VARCHAR) FROM purchase_items c WHERE c.variant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_variants p WHERE p.id = c.variant_id)
UNION ALL
SELECT 'invoice_items', 'foreign_key', 'variant_id', CAST(c.id AS VARCHAR) FROM invoice_items c WHERE c.variant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_variants p WHERE p.id = c.variant_id)
UNION ALL
SELECT 'invoice_items', 'foreign_key', 'invoice_id', CAST(c.id AS VARCHAR) FROM invoice_items c WHERE c.invoice_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM invoices p WHERE p.id = c.invoice_id)
UNION ALL
SELECT 'stock_movements', 'foreign_key', 'invoice_id', CAST(c.id AS VARCHAR) FROM stock_movements c WHERE c.invoice_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM invoices p WHERE p.id = c.invoice_id)
UNION ALL
SELECT 'invoices', 'foreign_key', 'customer_id', CAST(c.id AS VARCHAR) FROM invoices c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.id = c.customer_id)
UNION ALL
SELECT 'cash_ledger', 'foreign_key', 'customer_id', CAST(c.id AS VARCHAR) FROM cash_ledger c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.id = c.customer_id)
UNION ALL
SELECT 'debt_payments', 'foreign_key', 'debt_id', CAST(c.id AS VARCHAR) FROM debt_payments c WHERE c.debt_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM debts p WHERE p.id = c.debt_id)
) AS v(table_name, rule, column_name, row_key)
