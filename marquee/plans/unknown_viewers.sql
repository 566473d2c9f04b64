WITH view_input AS (SELECT * FROM view_messages), {{decoded_views}}, {{current_segments}}
SELECT v.user_id, count(*)::BIGINT AS views,
       bool_or(v.user_id IN (SELECT user_id FROM members)) AS is_member
FROM decoded_views v
WHERE v.valid AND v.user_id NOT IN (SELECT user_id FROM current_segments)
GROUP BY v.user_id
