-- Customers whose normalized name contains a term or whose phone digits contain its digits.
WITH t AS (SELECT term, trim(regexp_replace(lower(translate(regexp_replace(term, '[ً-ٰٟـ]', '', 'g'), 'آأإٱىئةؤ٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', 'ااااييهو01234567890123456789')), '\s+', ' ', 'g')) AS nt, regexp_replace(translate(term, '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'), '[^0-9]', '', 'g') AS td FROM (VALUES ('احمد'), ('الحلبى'), ('٠٩٠٠ ٥')) AS v(term)),
c AS (SELECT id, trim(regexp_replace(lower(translate(regexp_replace(name, '[ً-ٰٟـ]', '', 'g'), 'آأإٱىئةؤ٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', 'ااااييهو01234567890123456789')), '\s+', ' ', 'g')) AS n, regexp_replace(translate(phone, '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'), '[^0-9]', '', 'g') AS ph FROM customers)
SELECT t.term, c.id AS customer_id FROM c JOIN t
  ON coalesce(contains(c.n, t.nt), false) OR (length(t.td) > 0 AND coalesce(contains(c.ph, t.td), false))
