-- Each stored product with its brand, shop and creation-year attributes.
SELECT p.productid, p.product_name, p.brandid, b.brand_name, p.price, p.review_count, p.quantity_sold, p.shopid,
       s.shop_name, s.review_count AS shop_review_count, s.total_follower, p.dateid,
       CAST(year(DATE '2018-01-01' + CAST(p.dateid - 1 AS INTEGER)) AS INTEGER) AS year
FROM wh_product p
LEFT JOIN wh_brand b ON p.brandid = b.brandid
LEFT JOIN wh_shop s ON p.shopid = s.shopid
