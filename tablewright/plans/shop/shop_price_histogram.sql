WITH complete_products AS (SELECT * FROM shop_products WHERE product_id IS NOT NULL AND title IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND review_count IS NOT NULL AND discount IS NOT NULL AND NOT isnan(discount) AND brand IS NOT NULL AND season IS NOT NULL AND sales_code IS NOT NULL AND NOT isnan(sales_code) AND price IS NOT NULL AND NOT isnan(price)),
b AS (SELECT min(price) AS lo0, max(price) AS hi0, (max(price) - min(price)) / 50.0 AS w FROM complete_products),
binned AS (SELECT CASE WHEN b.hi0 = b.lo0 THEN 1 ELSE least(CAST(floor((price - b.lo0) / b.w) AS BIGINT) + 1, 50) END AS bin FROM complete_products, b),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo0 + (g.bin - 1) * b.w AS lo, b.lo0 + g.bin * b.w AS hi, coalesce(c.n, 0) AS n
FROM range(1, 51) g(bin) CROSS JOIN b LEFT JOIN counts c ON c.bin = g.bin
