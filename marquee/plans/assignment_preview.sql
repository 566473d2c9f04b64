WITH {{current_segments}}
SELECT user_id, cluster_id FROM current_segments ORDER BY user_id LIMIT 10
