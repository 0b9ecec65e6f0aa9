WITH sold AS (SELECT o.product_id, o.order_date, o.quantity, m.price FROM restaurant_orders o JOIN menu_products m USING (product_id) WHERE o.order_date IS NOT NULL),
days AS (SELECT DISTINCT product_id, order_date AS day, price FROM sold),
near AS (
  SELECT d.product_id, d.day, d.price, coalesce(sum(s.quantity) FILTER (s.order_date > d.day - 7), 0) AS units_7d,
         coalesce(sum(s.quantity) FILTER (s.order_date <= d.day - 7), 0) AS units_before
  FROM days d JOIN sold s ON s.product_id = d.product_id AND s.order_date BETWEEN d.day - 13 AND d.day
  GROUP BY ALL)
SELECT product_id, day, units_7d, units_before, units_7d * price AS value_7d FROM near
