-- One row per distinct stored movement.
SELECT DISTINCT id, created_at, product_id, qty, type, invoice_id FROM stock_movements
