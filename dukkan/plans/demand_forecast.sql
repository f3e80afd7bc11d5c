-- Weekly forecast per live product for the 4 weeks after the last complete week: the
-- average weekly quantity sold over the last 8 complete weeks (or those since its first sale).
WITH every_sale AS (
    SELECT product_id, qty, CAST(timezone('UTC', created_at) AS DATE) AS day, CAST(date_trunc('week', timezone('UTC', created_at)) AS DATE) AS week
    FROM (SELECT DISTINCT * FROM stock_movements) WHERE type = 'sale'
), last AS (
    SELECT CAST(date_trunc('week', max(day) + INTERVAL 1 DAY) - INTERVAL 7 DAY AS DATE) AS last_week
    FROM every_sale
), sales AS (SELECT s.* FROM every_sale s, last l WHERE s.week <= l.last_week),
per AS (
    SELECT s.product_id, l.last_week, min(s.week) AS first_week,
           sum(s.qty) FILTER (WHERE s.week > l.last_week - INTERVAL 56 DAY) AS recent
    FROM sales s, last l GROUP BY 1, 2
), rate AS (
    SELECT p.product_id, p.last_week,
           CAST(least(8, CAST(date_diff('day', p.first_week, p.last_week) / 7 + 1 AS INTEGER)) AS INTEGER) AS weeks,
           coalesce(p.recent, 0.0) AS recent
    FROM per p JOIN products pr ON pr.id = p.product_id AND NOT coalesce(pr.deleted, false)
)
SELECT product_id, CAST(last_week + INTERVAL (7 * h) DAY AS DATE) AS week_start,
       recent / weeks AS forecast_qty, weeks AS history_weeks_used
FROM rate, range(1, 5) AS t(h)
