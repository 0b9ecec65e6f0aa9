WITH w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) AS rn FROM order_updates) WHERE rn = 1),
new AS (
  SELECT order_id, diner_id, staff_id, product_id, quantity, price, order_date, status FROM restaurant_orders WHERE order_id NOT IN (SELECT order_id FROM w)
  UNION ALL
  SELECT order_id, diner_id, staff_id, product_id, quantity, price, order_date, status FROM w WHERE op = 'upsert'),
both_versions AS (
  SELECT coalesce(o.order_id, n.order_id) AS order_id, o.order_id IS NULL AS added, n.order_id IS NULL AS removed,
         list_filter([CASE WHEN o.diner_id IS DISTINCT FROM n.diner_id THEN 'diner_id' END, CASE WHEN o.staff_id IS DISTINCT FROM n.staff_id THEN 'staff_id' END,
                      CASE WHEN o.product_id IS DISTINCT FROM n.product_id THEN 'product_id' END, CASE WHEN o.quantity IS DISTINCT FROM n.quantity THEN 'quantity' END,
                      CASE WHEN o.price IS DISTINCT FROM n.price THEN 'price' END, CASE WHEN o.order_date IS DISTINCT FROM n.order_date THEN 'order_date' END,
                      CASE WHEN o.status IS DISTINCT FROM n.status THEN 'status' END], lambda x: x IS NOT NULL) AS columns
  FROM restaurant_orders o FULL JOIN new n ON n.order_id = o.order_id)
SELECT order_id, CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN NOT added AND NOT removed THEN columns END AS changed_columns
FROM both_versions WHERE added OR removed OR len(columns) > 0
