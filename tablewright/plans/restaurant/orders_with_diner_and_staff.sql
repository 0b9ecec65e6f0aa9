SELECT o.order_id, o.quantity, o.order_date, d.name AS diner_name, s.name AS staff_name FROM restaurant_orders o JOIN diners d ON o.diner_id = d.diner_id JOIN staff s ON o.staff_id = s.staff_id
