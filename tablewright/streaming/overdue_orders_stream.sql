WITH changes AS (
  SELECT DISTINCT update_id, order_id, staff_id, changed_at, coalesce(op = 'upsert' AND lower(strip_accents(status)) = 'pendente', false) AS pending
  FROM order_updates),
marked AS (SELECT *, lag(pending, 1, false) OVER w AS was FROM changes WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, update_id)),
turns AS (SELECT *, lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS until FROM marked WHERE pending <> was)
SELECT order_id, changed_at AS pending_since, staff_id FROM turns
WHERE pending AND coalesce(until, (SELECT max(changed_at) FROM order_updates)) - changed_at > INTERVAL 168 HOUR
