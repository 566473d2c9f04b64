WITH view_input AS (SELECT * FROM view_messages), {{decoded_views}},
candidates AS (
  SELECT v."partition", v."offset", v.arrival, v.item_id, v.user_id, w.cluster_id,
         row_number() OVER (PARTITION BY v."partition", v."offset"
                            ORDER BY w.written_at DESC NULLS LAST, w.write_seq DESC NULLS LAST) AS rn
  FROM decoded_views v
  LEFT JOIN segment_writes w ON w.user_id = v.user_id AND w.written_at <= v.arrival
  WHERE v.valid
)
SELECT "partition", "offset", arrival, item_id, user_id, cluster_id FROM candidates WHERE rn = 1
