-- Quantity of each top-three brand name and of all other brands together as Others.
WITH g AS (
  SELECT b.brand_name, CAST(COALESCE(SUM(p.quantity_sold), 0) AS BIGINT) AS sum_quantity
  FROM wh_product p LEFT JOIN wh_brand b ON p.brandid = b.brandid
  GROUP BY b.brand_name),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY sum_quantity DESC, brand_name ASC NULLS LAST) AS rank FROM g)
SELECT CASE WHEN rank <= 3 THEN brand_name ELSE 'Others' END AS bucket, rank <= 3 AS in_top,
       CAST(SUM(sum_quantity) AS BIGINT) AS sum_quantity
FROM r GROUP BY 1, 2
