-- Message count, offset range and null values per topic and partition of the four topics.
WITH m AS (
  SELECT topic, "partition", "offset", value FROM product_messages
  UNION ALL SELECT topic, "partition", "offset", value FROM shop_messages
  UNION ALL SELECT topic, "partition", "offset", value FROM brand_messages
  UNION ALL SELECT topic, "partition", "offset", value FROM date_messages)
SELECT topic, "partition", COUNT(*) AS messages, MIN("offset") AS first_offset, MAX("offset") AS last_offset,
       CAST(SUM(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_values
FROM m GROUP BY topic, "partition"
