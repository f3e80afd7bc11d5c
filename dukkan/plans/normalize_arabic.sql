-- Search form of every product name: marks removed, letters and digits folded, lower case,
-- whitespace collapsed and trimmed.
SELECT id AS product_id, trim(regexp_replace(lower(translate(regexp_replace(name, '[ً-ٰٟـ]', '', 'g'), 'آأإٱىئةؤ٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', 'ااااييهو01234567890123456789')), '\s+', ' ', 'g')) AS name_norm FROM products
