WITH listed AS (
  SELECT product_id, trim(part) AS ingredient, lower(strip_accents(trim(part))) AS same
  FROM (SELECT product_id, unnest(string_split(ingredients, ',')) AS part FROM menu_details) WHERE trim(part) <> ''),
names AS (SELECT same, min(ingredient) AS ingredient FROM listed GROUP BY same),
needed AS (SELECT DISTINCT product_id, same FROM listed)
SELECT n.ingredient, CAST(date_trunc('month', o.order_date) AS DATE) AS month, count(DISTINCT o.product_id) AS products,
       coalesce(sum(o.quantity), 0) AS portions
FROM restaurant_orders o JOIN needed USING (product_id) JOIN names n USING (same) GROUP BY 1, 2
