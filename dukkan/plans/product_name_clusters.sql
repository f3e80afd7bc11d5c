-- Clusters of live products linked by equal normalized name or equal trimmed, non-empty
-- barcode, taken transitively; the cluster id is its smallest product id.
WITH RECURSIVE live AS (
    SELECT id, name, qr FROM products WHERE NOT coalesce(deleted, false)
), links AS (
    SELECT id AS node, 'n:' || trim(regexp_replace(lower(translate(regexp_replace(name, '[ً-ٰٟـ]', '', 'g'), 'آأإٱىئةؤ٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', 'ااااييهو01234567890123456789')), '\s+', ' ', 'g')) AS key FROM live
    UNION
    SELECT id, 'q:' || trim(qr) FROM live WHERE qr IS NOT NULL AND trim(qr) <> ''
), reach(node, label) AS (
    SELECT id, id FROM live
    UNION
    SELECT l2.node, r.label
    FROM reach r JOIN links l1 ON l1.node = r.node JOIN links l2 ON l2.key = l1.key
), labelled AS (
    SELECT node, min(label) AS cluster_id FROM reach GROUP BY node
), sizes AS (
    SELECT cluster_id, count(*) AS size FROM labelled GROUP BY cluster_id HAVING count(*) >= 2
)
SELECT l.node AS product_id, l.cluster_id, s.size
FROM labelled l JOIN sizes s ON s.cluster_id = l.cluster_id
