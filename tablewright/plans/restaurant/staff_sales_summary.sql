SELECT s.staff_id, s.name, s.role, count(o.order_id) AS n_orders, coalesce(sum(o.quantity * p.price), 0) AS value
FROM staff s LEFT JOIN restaurant_orders o ON o.staff_id = s.staff_id LEFT JOIN menu_products p ON p.product_id = o.product_id
GROUP BY s.staff_id, s.name, s.role
