WITH complete_products AS (SELECT * FROM shop_products WHERE product_id IS NOT NULL AND title IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND review_count IS NOT NULL AND discount IS NOT NULL AND NOT isnan(discount) AND brand IS NOT NULL AND season IS NOT NULL AND sales_code IS NOT NULL AND NOT isnan(sales_code) AND price IS NOT NULL AND NOT isnan(price)),
sample AS (SELECT product_id, title, rating, review_count, discount, brand, season, sales_code, price FROM complete_products ORDER BY md5('42:' || CAST(product_id AS VARCHAR)), product_id LIMIT 1000)
SELECT regr_slope(review_count, sales_code) AS slope, regr_intercept(review_count, sales_code) AS intercept, regr_r2(review_count, sales_code) AS r2 FROM sample
