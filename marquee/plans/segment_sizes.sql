WITH {{current_segments}}
SELECT cluster_id, count(*)::BIGINT AS users FROM current_segments GROUP BY cluster_id
