-- Total quantity per exact shop name; products with a null or unknown shop form the null-name group.
SELECT s.shop_name, CAST(COALESCE(SUM(p.quantity_sold), 0) AS BIGINT) AS sum_quantity
FROM wh_product p LEFT JOIN wh_shop s ON p.shopid = s.shopid
GROUP BY s.shop_name
