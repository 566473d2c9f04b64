current_segments AS (
  SELECT user_id, arg_max(cluster_id, write_seq) AS cluster_id, max(write_seq) AS write_seq
  FROM segment_writes GROUP BY user_id
)
