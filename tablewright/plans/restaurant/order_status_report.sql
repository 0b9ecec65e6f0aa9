SELECT order_id, coalesce(status, 'Cancelado') AS status_report FROM restaurant_orders
