SELECT d.diner_id, d.name AS diner_name, c.n AS n_orders FROM (SELECT diner_id, count(*) AS n FROM restaurant_orders WHERE diner_id IS NOT NULL GROUP BY diner_id) c JOIN diners d ON d.diner_id = c.diner_id ORDER BY n_orders DESC
