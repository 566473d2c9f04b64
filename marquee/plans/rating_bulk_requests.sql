WITH rating_input AS (SELECT * FROM rating_messages), {{decoded_ratings}}
SELECT user_id, '/' || user_id || '/ratings' AS path,
       string_agg(item_id || ',' || rating::VARCHAR, chr(10) ORDER BY arrival, "partition", "offset") AS body,
       count(*)::BIGINT AS n_ratings
FROM decoded_ratings WHERE valid GROUP BY user_id
