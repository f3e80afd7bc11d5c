-- Units sold while each offer ran and in the equally long time before it.
WITH live AS (
    SELECT id FROM (
        SELECT id, deleted, client_key, row_number() OVER (
            PARTITION BY client_key ORDER BY server_updated_at, id) AS rn FROM invoices)
    WHERE (client_key IS NULL OR rn = 1) AND NOT coalesce(deleted, false)),
lines AS (
    SELECT DISTINCT id, product_id, variant_id, qty, created_at FROM invoice_items
    WHERE qty > 0 AND invoice_id IN (SELECT id FROM live)),
ran AS (
    SELECT id AS offer_id, product_id, variant_id, start_at, end_at,
           start_at - (end_at - start_at) AS first_at
    FROM offers
    WHERE active AND NOT deleted AND discount_type IN ('percent', 'fixed') AND start_at < end_at),
units AS (
    SELECT offer_id, any_value(first_at) AS first_at, any_value(end_at) AS end_at,
           coalesce(sum(qty) FILTER (created_at < start_at), 0)::DOUBLE AS units_before,
           coalesce(sum(qty) FILTER (created_at >= start_at), 0)::DOUBLE AS units_during
    FROM ran LEFT JOIN lines ON lines.product_id = ran.product_id
        AND (ran.variant_id IS NULL OR ran.variant_id = lines.variant_id)
        AND created_at >= first_at AND created_at < end_at
    GROUP BY offer_id)
SELECT offer_id, units_before, units_during,
       CASE WHEN units_before <> 0 THEN units_during / units_before - 1 END AS uplift,
       first_at >= (SELECT min(created_at) FROM invoice_items)
           AND end_at <= (SELECT max(created_at) FROM invoice_items) AS complete
FROM units
