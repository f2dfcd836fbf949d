-- Each shop name's share of the total quantity.
WITH g AS (
  SELECT s.shop_name, CAST(COALESCE(SUM(p.quantity_sold), 0) AS BIGINT) AS sum_quantity
  FROM wh_product p LEFT JOIN wh_shop s ON p.shopid = s.shopid
  GROUP BY s.shop_name)
SELECT shop_name, sum_quantity, sum_quantity / NULLIF(SUM(sum_quantity) OVER (), 0) AS share FROM g
