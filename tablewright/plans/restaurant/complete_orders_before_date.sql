SELECT order_id, diner_id, staff_id, product_id, quantity, price, order_date, CASE WHEN order_date < DATE '2024-07-06' THEN 'Concluído' ELSE status END AS status FROM restaurant_orders
