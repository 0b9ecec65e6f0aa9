SELECT o.order_id, o.quantity, o.order_date, d.name AS diner_name, d.email AS diner_email FROM restaurant_orders o JOIN diners d ON o.diner_id = d.diner_id
