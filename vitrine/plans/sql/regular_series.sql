-- Yearly quantity per brand name, every year from the first to the last, missing years as 0.
WITH y AS (
  SELECT b.brand_name, CAST(year(DATE '2018-01-01' + CAST(p.dateid - 1 AS INTEGER)) AS INTEGER) AS year,
         p.quantity_sold
  FROM wh_product p LEFT JOIN wh_brand b ON p.brandid = b.brandid
  WHERE p.dateid IS NOT NULL),
t AS (SELECT brand_name, year, COALESCE(SUM(quantity_sold), 0) AS quantity FROM y GROUP BY brand_name, year),
bounds AS (SELECT brand_name, MIN(year) AS y0, MAX(year) AS y1 FROM t GROUP BY brand_name),
grid AS (SELECT brand_name, CAST(unnest(generate_series(y0, y1)) AS INTEGER) AS year, y1 FROM bounds)
SELECT g.brand_name, g.year, CAST(COALESCE(t.quantity, 0) AS BIGINT) AS quantity, g.year < g.y1 AS fitted
FROM grid g LEFT JOIN t ON g.brand_name IS NOT DISTINCT FROM t.brand_name AND g.year = t.year
