WITH active AS (SELECT DISTINCT diner_id, date_trunc('month', order_date)::date AS m FROM restaurant_orders WHERE diner_id IS NOT NULL AND order_date IS NOT NULL),
first AS (SELECT diner_id, min(m) AS cohort FROM active GROUP BY diner_id),
sizes AS (SELECT cohort, count(*) AS n FROM first GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, m)::int AS months_later, count(*) AS diners, count(*)::double / any_value(n) AS share
FROM active JOIN first USING (diner_id) JOIN sizes USING (cohort) GROUP BY cohort, months_later
