-- Each shop name's share, labelled with its name when in the top three, else Others.
WITH g AS (
  SELECT s.shop_name, CAST(COALESCE(SUM(p.quantity_sold), 0) AS BIGINT) AS sum_quantity
  FROM wh_product p LEFT JOIN wh_shop s ON p.shopid = s.shopid
  GROUP BY s.shop_name),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY sum_quantity DESC, shop_name ASC NULLS LAST) AS rank,
             SUM(sum_quantity) OVER () AS total FROM g)
SELECT shop_name, CASE WHEN rank <= 3 THEN shop_name ELSE 'Others' END AS bucket, rank <= 3 AS in_top,
       sum_quantity, sum_quantity / NULLIF(total, 0) AS share
FROM r
