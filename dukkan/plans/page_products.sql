-- The 50 live products after ('ش', '') in (name, id) order.
SELECT CAST(row_number() OVER (ORDER BY name, id) AS INTEGER) AS pos, id AS product_id, name
FROM (SELECT id, name FROM products
      WHERE NOT coalesce(deleted, false) AND (name > 'ش' OR (name = 'ش' AND id > ''))
      ORDER BY name, id LIMIT 50)
