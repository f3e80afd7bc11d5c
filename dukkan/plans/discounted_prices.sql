-- Base price of each offer's size or product and the price after its discount.
WITH b AS (
    SELECT o.id, o.discount_type, o.discount_value,
           CASE WHEN o.variant_id IS NOT NULL THEN v.price_sell ELSE p.price_sell END AS base
    FROM offers o LEFT JOIN product_variants v ON v.id = o.variant_id
    LEFT JOIN products p ON p.id = o.product_id
    WHERE o.discount_type IN ('percent', 'fixed')
)
SELECT id AS offer_id, base AS base_price,
       CASE WHEN base IS NOT NULL THEN greatest(CASE discount_type
            WHEN 'percent' THEN base * (1 - discount_value / 100)
            ELSE base - discount_value END, 0.0) END AS discounted_price
FROM b
