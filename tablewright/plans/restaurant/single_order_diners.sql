SELECT d.diner_id, d.name, d.email, c.n AS n_orders FROM (SELECT diner_id, count(*) AS n FROM restaurant_orders WHERE diner_id IS NOT NULL GROUP BY diner_id HAVING count(*) = 1) c JOIN diners d ON d.diner_id = c.diner_id
