SELECT order_id, diner_id, staff_id, product_id, quantity, price, order_date, status FROM restaurant_orders WHERE staff_id = 4 AND lower(strip_accents(status)) = 'pendente'
