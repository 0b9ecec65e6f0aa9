WITH w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) AS rn FROM order_updates) WHERE rn = 1)
SELECT order_id, diner_id, staff_id, product_id, quantity, price, order_date, status FROM restaurant_orders WHERE order_id NOT IN (SELECT order_id FROM w)
UNION ALL
SELECT order_id, diner_id, staff_id, product_id, quantity, price, order_date, status FROM w WHERE op = 'upsert'
