-- Share of each top-three shop name and of all other shops as one Others bucket.
WITH g AS (
  SELECT s.shop_name, CAST(COALESCE(SUM(p.quantity_sold), 0) AS BIGINT) AS sum_quantity
  FROM wh_product p LEFT JOIN wh_shop s ON p.shopid = s.shopid
  GROUP BY s.shop_name),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY sum_quantity DESC, shop_name ASC NULLS LAST) AS rank FROM g),
b AS (SELECT CASE WHEN rank <= 3 THEN shop_name ELSE 'Others' END AS bucket, rank <= 3 AS in_top,
             SUM(sum_quantity) AS s FROM r GROUP BY 1, 2)
SELECT bucket, in_top, s / NULLIF(SUM(s) OVER (), 0) AS share FROM b
