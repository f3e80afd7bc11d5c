-- Products that repeat an earlier product's exact (name, stock_qty, price_sell, price_buy)
-- key, with the earliest product of the group by (created_at, id) as survivor.
WITH ranked AS (
    SELECT id,
           row_number() OVER w AS rn,
           first_value(id) OVER w AS keep_id
    FROM products
    WINDOW w AS (PARTITION BY name, stock_qty, price_sell, price_buy ORDER BY created_at, id)
)
SELECT id AS dup_id, keep_id FROM ranked WHERE rn > 1
