WITH changes AS (SELECT DISTINCT update_id, order_id, op, changed_at FROM order_updates)
SELECT d.update_id, d.order_id, d.changed_at AS deleted_at,
       (SELECT u.update_id FROM changes u
        WHERE u.order_id = d.order_id AND u.op = 'upsert' AND (u.changed_at, u.update_id) < (d.changed_at, d.update_id)
          AND u.changed_at >= d.changed_at - INTERVAL 168 HOUR
        ORDER BY u.changed_at DESC, u.update_id DESC LIMIT 1) AS upsert_id
FROM changes d WHERE d.op = 'delete'
