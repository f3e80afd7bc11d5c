-- Mixes with a missing ingredient at any depth; no shortest way is longer than the number of mixes.
WITH RECURSIVE reached AS (
    SELECT DISTINCT p.id AS mix_id, linked_product_id AS ingredient_id, 1 AS depth
    FROM products p JOIN product_mix_links ON mix_product_id = p.id
    WHERE type = 'mix' AND NOT coalesce(deleted, false)
    UNION
    SELECT mix_id, linked_product_id, depth + 1
    FROM reached JOIN products p ON p.id = ingredient_id AND type = 'mix'
    JOIN product_mix_links ON mix_product_id = p.id
    WHERE depth < (SELECT count(*) FROM products WHERE type = 'mix')),
sizes AS (
    SELECT product_id, sum(stock_qty::DECIMAL(18,4)) AS stock FROM product_variants GROUP BY product_id),
nearest AS (SELECT mix_id, ingredient_id, min(depth) AS depth FROM reached GROUP BY ALL)
SELECT * FROM (
    SELECT DISTINCT mix_id, ingredient_id,
           CASE WHEN p.id IS NULL THEN 'unknown' WHEN deleted THEN 'deleted'
                WHEN coalesce(CASE WHEN type = 'sizes' THEN stock ELSE stock_qty END, 0)::DECIMAL(18,4) <= 0
                THEN 'sold_out' END AS reason, depth
    FROM nearest LEFT JOIN products p ON p.id = ingredient_id
    LEFT JOIN sizes s ON s.product_id = p.id
    WHERE type IS DISTINCT FROM 'mix')
WHERE reason IS NOT NULL
