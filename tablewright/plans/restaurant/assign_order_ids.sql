WITH fresh AS (
  SELECT update_id, min(changed_at) AS changed_at FROM order_updates u
  WHERE op = 'upsert' AND NOT EXISTS (SELECT 1 FROM restaurant_orders o WHERE o.order_id = u.order_id)
  GROUP BY update_id)
SELECT update_id, (SELECT coalesce(max(order_id), 0) FROM restaurant_orders) + row_number() OVER (ORDER BY changed_at, update_id) AS new_order_id
FROM fresh
