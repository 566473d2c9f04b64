WITH rating_input AS (
  SELECT * FROM rating_messages
  QUALIFY row_number() OVER (PARTITION BY epoch_us(arrival) // 15000000, topic, key, value ORDER BY "partition", "offset") = 1
), {{decoded_ratings}}
SELECT "partition", "offset", topic || '-' || "partition" || '-' || "offset" AS request_id,
       user_id, '/' || user_id || '/ratings' AS path, item_id || ',' || rating::VARCHAR AS body,
       (SELECT count(*) FROM delivery_log l WHERE l."partition" = d."partition" AND l."offset" = d."offset") AS attempts
FROM decoded_ratings d
WHERE valid AND NOT EXISTS (
  FROM delivery_log l WHERE l."partition" = d."partition" AND l."offset" = d."offset" AND l.status BETWEEN 200 AND 299
)
