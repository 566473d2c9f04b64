WITH {{current_segments}}
SELECT user_id, cluster_id, write_seq FROM current_segments
