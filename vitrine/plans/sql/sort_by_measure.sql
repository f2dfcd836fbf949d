-- Product names by total quantity, largest first, ties by name.
WITH g AS (
  SELECT product_name, CAST(COALESCE(SUM(quantity_sold), 0) AS BIGINT) AS sum_quantity
  FROM wh_product GROUP BY product_name)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sum_quantity DESC, product_name ASC) AS INTEGER) AS position,
       product_name, sum_quantity
FROM g
