-- Monthly sales net of returns, their first-in-first-out cost, and other income and withdrawals.
WITH live AS (
    SELECT id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month,
           CASE WHEN rate_to_usd > 0 THEN rate_to_usd
                WHEN currency_code IS NULL OR currency_code = 'USD' THEN 1.0 END AS rate
    FROM (SELECT *, row_number() OVER (PARTITION BY client_key ORDER BY server_updated_at, id) AS rn
          FROM invoices)
    WHERE (client_key IS NULL OR rn = 1) AND NOT coalesce(deleted, false)),
lines AS (
    SELECT l.*, live.month, live.rate, l.qty::DECIMAL(18,4) AS q,
           sum(l.qty::DECIMAL(18,4)) OVER (PARTITION BY invoice_id, product_id
                                           ORDER BY created_at DESC, l.id DESC) AS e
    FROM (SELECT DISTINCT * FROM invoice_items) l JOIN live ON live.id = l.invoice_id WHERE l.qty > 0),
given_back AS (
    SELECT invoice_id, product_id, sum(qty::DECIMAL(18,4)) AS back
    FROM (SELECT DISTINCT * FROM stock_movements) WHERE type = 'return' AND qty > 0 GROUP BY ALL),
net AS (
    SELECT l.*, q - greatest(0, least(q, coalesce(back, 0) - (e - q))) AS net
    FROM lines l LEFT JOIN given_back b ON b.invoice_id = l.invoice_id AND b.product_id = l.product_id),
sold AS (
    SELECT *, sum(net) OVER (PARTITION BY product_id, variant_id ORDER BY created_at, id) AS upto
    FROM net WHERE net > 0),
lots AS (
    SELECT id, product_id, variant_id, unit_price_buy, qty::DECIMAL(18,4) AS q,
           sum(qty::DECIMAL(18,4)) OVER (PARTITION BY product_id, variant_id ORDER BY created_at, id) AS upto
    FROM purchase_items WHERE qty > 0),
covered AS (
    SELECT s.month, s.id, sum(least(l.upto, s.upto) - greatest(l.upto - l.q, s.upto - s.net)) AS qty,
           sum((least(l.upto, s.upto) - greatest(l.upto - l.q, s.upto - s.net))::DOUBLE
               * l.unit_price_buy) AS cost
    FROM sold s JOIN lots l ON l.product_id = s.product_id
        AND l.variant_id IS NOT DISTINCT FROM s.variant_id
        AND l.upto - l.q < s.upto AND s.upto - s.net < l.upto
    GROUP BY ALL),
sales AS (
    SELECT n.month, sum(coalesce(subtotal, n.qty * unit_price) * net::DOUBLE / n.qty * rate) AS revenue,
           sum(cost) AS cost, sum(net - coalesce(c.qty, 0))::DOUBLE AS uncosted
    FROM net n LEFT JOIN covered c ON c.id = n.id GROUP BY 1),
cash AS (
    SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, type,
           coalesce(usd_amount, coalesce(amount_currency, amount)
             * CASE WHEN rate_to_usd > 0 THEN rate_to_usd
                    WHEN currency_code IS NULL OR currency_code = 'USD' THEN 1.0 END) AS usd
    FROM cash_ledger WHERE NOT coalesce(deleted, false) AND type IN ('income', 'withdrawal')),
other AS (
    SELECT month, sum(usd) FILTER (type = 'income') AS income,
           sum(usd) FILTER (type = 'withdrawal') AS withdrawals
    FROM cash GROUP BY 1)
SELECT month, coalesce(revenue, 0.0) AS revenue_usd, coalesce(cost, 0.0) AS cost_usd,
       coalesce(uncosted, 0.0) AS uncosted_qty,
       coalesce(revenue, 0.0) - coalesce(cost, 0.0) AS gross_profit_usd,
       coalesce(income, 0.0) AS other_income_usd, coalesce(withdrawals, 0.0) AS withdrawals_usd
FROM sales FULL JOIN other USING (month)
