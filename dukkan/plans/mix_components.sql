-- Each mix with its direct components.
SELECT m.id AS mix_id, m.name, m.recipe_text, l.linked_product_id AS component_id,
       c.name AS component_name
FROM products m
LEFT JOIN (SELECT DISTINCT mix_product_id, linked_product_id FROM product_mix_links) l
    ON l.mix_product_id = m.id
LEFT JOIN products c ON c.id = l.linked_product_id
WHERE m.type = 'mix'
