-- Unweighted mean price per exact brand name.
SELECT b.brand_name, AVG(p.price) AS avg_price
FROM wh_product p LEFT JOIN wh_brand b ON p.brandid = b.brandid
GROUP BY b.brand_name
