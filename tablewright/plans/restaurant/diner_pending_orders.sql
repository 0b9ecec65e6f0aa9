SELECT d.name AS diner_name, o.order_id, o.status FROM diners d JOIN restaurant_orders o ON o.diner_id = d.diner_id WHERE lower(strip_accents(o.status)) = 'pendente' ORDER BY o.order_id DESC
