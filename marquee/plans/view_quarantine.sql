WITH view_input AS (SELECT * FROM view_messages), {{decoded_views}}, {{current_segments}}
SELECT "partition", "offset", arrival, value AS raw, 'undecodable' AS reason FROM decoded_views WHERE NOT valid
UNION ALL
SELECT "partition", "offset", arrival, value AS raw, 'unknown_user' AS reason FROM decoded_views
WHERE valid AND user_id NOT IN (SELECT user_id FROM current_segments)
