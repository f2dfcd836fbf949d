-- The ten product names with the largest total quantity, with their mean price.
WITH g AS (
  SELECT product_name, CAST(COALESCE(SUM(quantity_sold), 0) AS BIGINT) AS sum_quantity, AVG(price) AS avg_price
  FROM wh_product GROUP BY product_name),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY sum_quantity DESC, product_name ASC) AS position FROM g)
SELECT CAST(position AS INTEGER) AS position, product_name, sum_quantity, avg_price FROM r WHERE position <= 10
