SELECT order_id, diner_id, staff_id, product_id, quantity, price, order_date, status FROM restaurant_orders WHERE status IS NOT NULL AND lower(strip_accents(status)) <> 'concluido'
