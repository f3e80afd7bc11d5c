-- One cash outflow per purchase: exact lot total rounded once to 2 places, latest lot time.
SELECT purchase_id AS source_id, 'purchase' AS type, 'purchase' AS source_type,
       CAST(round(sum(CAST(CAST(qty AS DECIMAL(18,4)) AS DECIMAL(38,4))
                      * CAST(CAST(unit_price_buy AS DECIMAL(18,4)) AS DECIMAL(38,4))), 2) AS DOUBLE) AS amount,
       'USD' AS currency_code, max(created_at) AS created_at
FROM purchase_items GROUP BY purchase_id
