SELECT o.order_id, d.name AS diner_name, o.quantity * p.price AS order_value FROM restaurant_orders o JOIN menu_products p ON o.product_id = p.product_id JOIN diners d ON o.diner_id = d.diner_id ORDER BY order_value DESC NULLS LAST
