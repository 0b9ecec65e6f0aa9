SELECT CAST(timezone('UTC', changed_at) AS DATE) AS day, op, count(DISTINCT update_id) AS n FROM order_updates GROUP BY 1, 2
