-- Edited or deleted cash entries with previous and current values.
SELECT id AS entry_id, type,
       CASE WHEN coalesce(deleted, false) THEN 'deleted' ELSE 'edited' END AS status,
       prev_amount, amount, amount - prev_amount AS change, prev_note, note,
       CASE WHEN coalesce(deleted, false) AND deleted_at IS NOT NULL THEN deleted_at ELSE updated_at END AS changed_at
FROM cash_ledger WHERE coalesce(edited, false) OR coalesce(deleted, false)
