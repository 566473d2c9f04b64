WITH {{current_segments}}
SELECT 'clusterAssignment' AS hash, user_id::VARCHAR AS field, cluster_id::VARCHAR AS value FROM current_segments
