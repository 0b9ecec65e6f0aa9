SELECT order_id, diner_id, staff_id, product_id, quantity, price, order_date, status FROM restaurant_orders WHERE product_id IN (1, 3, 5, 7, 8)
