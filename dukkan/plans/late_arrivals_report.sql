-- Per UTC day of sale: invoices, those arriving over 24 hours late, and the longest delay.
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS invoices,
       count(*) FILTER (WHERE epoch_us(server_updated_at) - epoch_us(created_at) > 86400000000) AS late,
       max(epoch_us(server_updated_at) - epoch_us(created_at)) / 3600000000.0 AS max_delay_hours
FROM invoices GROUP BY 1
