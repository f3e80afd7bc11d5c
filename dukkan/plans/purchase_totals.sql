-- Per purchase: lots, exact total cost rounded once to 2 places, first and last lot time.
SELECT purchase_id, count(*) AS lots,
       CAST(round(sum(CAST(CAST(qty AS DECIMAL(18,4)) AS DECIMAL(38,4))
                      * CAST(CAST(unit_price_buy AS DECIMAL(18,4)) AS DECIMAL(38,4))), 2) AS DOUBLE) AS total,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM purchase_items GROUP BY 1
