-- Daily sold and returned quantity per product over distinct movements.
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, product_id,
       coalesce(sum(qty) FILTER (WHERE type = 'sale'), 0.0) AS sold,
       coalesce(sum(qty) FILTER (WHERE type = 'return'), 0.0) AS returned
FROM (SELECT DISTINCT * FROM stock_movements) WHERE type IN ('sale', 'return') GROUP BY 1, 2
