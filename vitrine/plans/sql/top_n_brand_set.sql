-- The three brand names with the largest total quantity, ties by name.
WITH g AS (
  SELECT b.brand_name, CAST(COALESCE(SUM(p.quantity_sold), 0) AS BIGINT) AS sum_quantity
  FROM wh_product p LEFT JOIN wh_brand b ON p.brandid = b.brandid
  GROUP BY b.brand_name),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY sum_quantity DESC, brand_name ASC NULLS LAST) AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, brand_name, sum_quantity FROM r WHERE rank <= 3
