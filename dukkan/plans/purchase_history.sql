-- Each product's lots with their position by (created_at, id).
SELECT product_id, id AS lot_id, purchase_id, variant_id, created_at, qty, unit_price_buy,
       remaining_qty,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY created_at, id) AS INTEGER) AS seq
FROM purchase_items
