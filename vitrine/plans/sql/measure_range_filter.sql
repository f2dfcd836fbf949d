-- Brand ids whose summed quantity lies in the inclusive range [1000, 30262].
SELECT brandid, CAST(SUM(quantity_sold) AS BIGINT) AS sum_quantity
FROM wh_product
GROUP BY brandid
HAVING SUM(quantity_sold) BETWEEN 1000 AND 30262
