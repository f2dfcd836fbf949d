-- Per creation year: summed quantity, counted names and counted rows.
SELECT CAST(year(DATE '2018-01-01' + CAST(dateid - 1 AS INTEGER)) AS INTEGER) AS year,
       CAST(COALESCE(SUM(quantity_sold), 0) AS BIGINT) AS sum_quantity,
       COUNT(product_name) AS product_name_count, COUNT(*) AS row_count
FROM wh_product
GROUP BY 1
