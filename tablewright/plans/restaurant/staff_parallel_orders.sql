WITH changes AS (SELECT DISTINCT * FROM order_updates),
feed AS (
SELECT order_id, CAST(NULL AS TIMESTAMP) AS valid_from, CAST(NULL AS BIGINT) AS update_id, 'upsert' AS op, diner_id, staff_id, product_id, quantity, price, order_date, status FROM restaurant_orders
UNION ALL
SELECT order_id, changed_at, update_id, op, diner_id, staff_id, product_id, quantity, price, order_date, status FROM changes
),
followed AS (SELECT *, lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST, update_id NULLS FIRST) AS valid_to FROM feed),
waits AS (
  SELECT * FROM (SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST, update_id NULLS FIRST) AS version,
         staff_id, status, coalesce(epoch_us(valid_from), -4e18) AS start, coalesce(epoch_us(valid_to), 4e18) AS stop
FROM followed WHERE op = 'upsert')
  WHERE lower(strip_accents(status)) = 'pendente' AND staff_id IS NOT NULL)
SELECT w.order_id, w.version, w.staff_id, count(DISTINCT x.order_id) AS parallel
FROM waits w LEFT JOIN waits x ON x.staff_id = w.staff_id AND x.order_id <> w.order_id AND w.start < w.stop AND x.start < x.stop
  AND x.start < w.stop AND w.start < x.stop
GROUP BY ALL
