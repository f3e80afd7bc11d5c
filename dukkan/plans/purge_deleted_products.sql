-- Rows removed and size references cleared by hard-deleting soft-deleted products.
WITH gone AS (SELECT id FROM products WHERE coalesce(deleted, false)),
gone_v AS (SELECT id FROM product_variants WHERE product_id IN (SELECT id FROM gone))
SELECT 'products' AS table_name, (SELECT count(*) FROM gone) AS rows_removed, 0 AS rows_nulled
UNION ALL
SELECT 'product_variants', count(*) FILTER (WHERE product_id IN (SELECT id FROM gone)), 0 FROM product_variants
UNION ALL
SELECT 'offers', count(*) FILTER (WHERE product_id IN (SELECT id FROM gone)),
       count(*) FILTER (WHERE product_id NOT IN (SELECT id FROM gone) AND variant_id IN (SELECT id FROM gone_v)) FROM offers
UNION ALL
SELECT 'purchase_items', count(*) FILTER (WHERE product_id IN (SELECT id FROM gone)),
       count(*) FILTER (WHERE product_id NOT IN (SELECT id FROM gone) AND variant_id IN (SELECT id FROM gone_v)) FROM purchase_items
UNION ALL
SELECT 'invoice_items', count(*) FILTER (WHERE product_id IN (SELECT id FROM gone)),
       count(*) FILTER (WHERE product_id NOT IN (SELECT id FROM gone) AND variant_id IN (SELECT id FROM gone_v)) FROM invoice_items
UNION ALL
SELECT 'stock_movements', count(*) FILTER (WHERE product_id IN (SELECT id FROM gone)), 0 FROM stock_movements
