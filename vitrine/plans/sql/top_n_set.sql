-- The three shop names with the largest total quantity, ties by name, null name last.
WITH g AS (
  SELECT s.shop_name, CAST(COALESCE(SUM(p.quantity_sold), 0) AS BIGINT) AS sum_quantity
  FROM wh_product p LEFT JOIN wh_shop s ON p.shopid = s.shopid
  GROUP BY s.shop_name),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY sum_quantity DESC, shop_name ASC NULLS LAST) AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, shop_name, sum_quantity FROM r WHERE rank <= 3
