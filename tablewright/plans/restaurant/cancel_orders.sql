SELECT order_id, diner_id, staff_id, product_id, quantity, price, order_date, CASE WHEN order_id IN (6) THEN NULL ELSE status END AS status FROM restaurant_orders
