-- Sold quantity and distinct lines per product after merging duplicate products into the
-- earliest row of each exact (name, stock_qty, price_sell, price_buy) group.
WITH survivors AS (
    SELECT id,
           first_value(id) OVER (PARTITION BY name, stock_qty, price_sell, price_buy
                                 ORDER BY created_at, id) AS keep_id
    FROM products
), lines AS (
    SELECT DISTINCT id, product_id, qty FROM invoice_items
)
SELECT coalesce(s.keep_id, l.product_id) AS product_id,
       sum(l.qty) AS qty,
       count(*) AS lines
FROM lines l
LEFT JOIN survivors s ON s.id = l.product_id
GROUP BY 1
