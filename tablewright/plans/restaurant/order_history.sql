WITH changes AS (SELECT DISTINCT * FROM order_updates),
feed AS (
SELECT order_id, CAST(NULL AS TIMESTAMP) AS valid_from, CAST(NULL AS BIGINT) AS update_id, 'upsert' AS op, diner_id, staff_id, product_id, quantity, price, order_date, status FROM restaurant_orders
UNION ALL
SELECT order_id, changed_at, update_id, op, diner_id, staff_id, product_id, quantity, price, order_date, status FROM changes
),
followed AS (SELECT *, lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST, update_id NULLS FIRST) AS valid_to FROM feed)
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST, update_id NULLS FIRST) AS version,
       valid_from, valid_to, diner_id, staff_id, product_id, quantity, price, order_date, status
FROM followed WHERE op = 'upsert'
