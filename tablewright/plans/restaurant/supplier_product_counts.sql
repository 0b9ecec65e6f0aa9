SELECT min(supplier) AS supplier, count(product_id) AS n_products FROM menu_details GROUP BY lower(strip_accents(supplier))
