-- Monthly sales as they stood when the month closed, and what changed them since.
WITH accepted AS (
    SELECT *, date_trunc('month', created_at) + INTERVAL 1 MONTH AS closes,
           CASE WHEN rate_to_usd > 0 THEN rate_to_usd
                WHEN currency_code IS NULL OR currency_code = 'USD' THEN 1 END AS rate
    FROM (SELECT *, row_number() OVER (PARTITION BY client_key ORDER BY server_updated_at, id) AS rn
          FROM invoices)
    WHERE client_key IS NULL OR rn = 1),
totals AS (
    SELECT date_trunc('month', created_at)::DATE AS month, rate,
           CASE WHEN server_updated_at >= closes THEN 'late' WHEN deleted THEN 'deleted' ELSE 'edited' END AS why,
           CASE WHEN deleted THEN 0 ELSE total_amount END AS now,
           CASE WHEN server_updated_at >= closes THEN 0
                WHEN deleted AND (deleted_at IS NULL OR deleted_at < closes) THEN 0
                WHEN edited AND updated_at >= closes AND json_valid(prev_snapshot)
                     AND json_type(prev_snapshot, '$.total_amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (prev_snapshot->>'$.total_amount')::DOUBLE
                ELSE total_amount END AS then_
    FROM accepted WHERE rate IS NOT NULL),
usd AS (
    SELECT month, why, (now * rate)::DECIMAL(28,10) AS now, (then_ * rate)::DECIMAL(28,10) AS then_
    FROM totals)
SELECT month, round(coalesce(sum(then_), 0), 2)::DOUBLE AS closed_usd,
       round(coalesce(sum(now - then_) FILTER (WHERE why = 'late'), 0), 2)::DOUBLE AS late_usd,
       round(coalesce(sum(now - then_) FILTER (WHERE why = 'edited'), 0), 2)::DOUBLE AS edited_usd,
       round(coalesce(sum(now - then_) FILTER (WHERE why = 'deleted'), 0), 2)::DOUBLE AS deleted_usd,
       round(coalesce(sum(now), 0), 2)::DOUBLE AS current_usd
FROM usd GROUP BY month
