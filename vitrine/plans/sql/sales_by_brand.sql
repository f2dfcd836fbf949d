-- Total and mean quantity per brand name, keeping totals in the inclusive range [1000, 30262].
SELECT b.brand_name, CAST(SUM(p.quantity_sold) AS BIGINT) AS sum_quantity, AVG(p.quantity_sold) AS avg_quantity
FROM wh_product p LEFT JOIN wh_brand b ON p.brandid = b.brandid
GROUP BY b.brand_name
HAVING SUM(p.quantity_sold) BETWEEN 1000 AND 30262
