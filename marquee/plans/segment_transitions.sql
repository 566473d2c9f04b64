SELECT from_cluster, to_cluster, count(*)::BIGINT AS moves FROM (
  SELECT lag(cluster_id) OVER (PARTITION BY user_id ORDER BY write_seq) AS from_cluster, cluster_id AS to_cluster
  FROM segment_writes
) WHERE from_cluster IS NOT NULL AND from_cluster <> to_cluster
GROUP BY from_cluster, to_cluster
