WITH rating_input AS (SELECT * FROM rating_messages), {{decoded_ratings}}
SELECT "partition", "offset",
       topic || '-' || "partition" || '-' || "offset"
         || CASE WHEN copy > 1 THEN '#' || copy ELSE '' END AS request_id,
       user_id, '/' || user_id || '/ratings' AS path, item_id || ',' || rating::VARCHAR AS body
FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY arrival) AS copy
  FROM decoded_ratings WHERE valid
)
