SELECT (SELECT count(*) FROM restaurant_orders) AS orders,
  (SELECT count(DISTINCT diner_id) FROM restaurant_orders) AS ordering_diners,
  (SELECT round(avg(price), 6) FROM menu_products) AS mean_price,
  (SELECT min(price) FROM menu_products) AS min_price,
  (SELECT max(price) FROM menu_products) AS max_price
