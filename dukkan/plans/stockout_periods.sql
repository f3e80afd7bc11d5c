-- Spans in which a product had no stock left.
WITH flow AS (
    SELECT product_id, created_at AS moment, qty::DECIMAL(18,4) AS change FROM purchase_items
    UNION ALL
    SELECT product_id, created_at, CASE type WHEN 'sale' THEN -qty ELSE qty END::DECIMAL(18,4)
    FROM (SELECT DISTINCT id, product_id, created_at, type, qty FROM stock_movements)
    WHERE type IN ('sale', 'return')),
instants AS (SELECT product_id, moment, coalesce(sum(change), 0) AS change FROM flow GROUP BY ALL),
levels AS (
    SELECT *, sum(change) OVER (PARTITION BY product_id ORDER BY moment) AS stock FROM instants),
starts AS (
    SELECT product_id, moment AS out_from, lead(moment) OVER (PARTITION BY product_id ORDER BY moment) AS next_out
    FROM levels WHERE stock <= 0 AND stock - change > 0)
SELECT s.product_id, out_from, min(moment) FILTER (WHERE stock > 0) AS out_until,
       min(stock)::DOUBLE AS lowest
FROM starts s JOIN levels l ON l.product_id IS NOT DISTINCT FROM s.product_id
    AND moment >= out_from AND (next_out IS NULL OR moment < next_out)
GROUP BY ALL
