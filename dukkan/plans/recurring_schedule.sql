-- Due dates of recurring debts up to 2026-06-30 23:59:59 UTC.
WITH r AS (
    SELECT id, due_date, recurrence_frequency AS f FROM debts
    WHERE coalesce(is_recurring, false) AND due_date IS NOT NULL
      AND recurrence_frequency IN ('daily', 'weekly', 'monthly', 'yearly')
), k AS (
    SELECT id, f, due_date, unnest(range(0, 2000)) AS k FROM r
), d AS (
    SELECT id, CAST(k AS INTEGER) AS k,
           timezone('UTC', CASE f WHEN 'daily' THEN timezone('UTC', due_date) + to_days(CAST(k AS INTEGER))
                                  WHEN 'weekly' THEN timezone('UTC', due_date) + to_days(CAST(7 * k AS INTEGER))
                                  WHEN 'monthly' THEN timezone('UTC', due_date) + to_months(CAST(k AS INTEGER))
                                  ELSE timezone('UTC', due_date) + to_years(CAST(k AS INTEGER)) END) AS due_at
    FROM k
)
SELECT id AS debt_id, k, due_at FROM d WHERE due_at <= TIMESTAMPTZ '2026-06-30 23:59:59+00'
