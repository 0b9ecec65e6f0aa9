SELECT d.diner_id, d.name, count(o.order_id) AS n_orders, coalesce(sum(o.quantity * p.price), 0) AS total_value, max(o.order_date) AS last_order
FROM diners d LEFT JOIN restaurant_orders o ON o.diner_id = d.diner_id LEFT JOIN menu_products p ON p.product_id = o.product_id
GROUP BY d.diner_id, d.name
