-- Stored shops in ascending key order with their position.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY shopid) AS INTEGER) AS position, shopid, shop_name FROM wh_shop
