-- Total quantity and mean price per product name in [550, 16715], largest first, no row limit.
WITH g AS (
  SELECT product_name, CAST(SUM(quantity_sold) AS BIGINT) AS sum_quantity, AVG(price) AS avg_price
  FROM wh_product GROUP BY product_name HAVING SUM(quantity_sold) BETWEEN 550 AND 16715)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sum_quantity DESC, product_name ASC) AS INTEGER) AS position,
       product_name, sum_quantity, avg_price
FROM g
