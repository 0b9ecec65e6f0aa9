SELECT category, round(avg(price), 6) AS mean_price FROM menu_products GROUP BY category
