SELECT product_id, name, price, CAST(rank() OVER (ORDER BY price DESC NULLS LAST) AS INTEGER) AS price_rank
FROM (SELECT product_id, name, price FROM menu_products ORDER BY price DESC NULLS LAST, product_id LIMIT 5)
