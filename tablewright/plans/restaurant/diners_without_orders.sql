SELECT d.diner_id, d.name, d.email FROM diners d WHERE NOT EXISTS (SELECT 1 FROM restaurant_orders o WHERE o.diner_id = d.diner_id)
