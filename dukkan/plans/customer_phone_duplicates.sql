-- Customers sharing their phone digits with another customer.
WITH k AS (
    SELECT id, regexp_replace(translate(phone, '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'),
                              '[^0-9]', '', 'g') AS phone_key
    FROM customers WHERE phone IS NOT NULL
), s AS (SELECT phone_key, count(*) AS n FROM k WHERE phone_key <> '' GROUP BY 1 HAVING count(*) > 1)
SELECT k.phone_key, k.id AS customer_id, s.n AS group_size FROM k JOIN s USING (phone_key)
