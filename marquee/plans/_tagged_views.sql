view_input AS (SELECT * FROM view_messages),
{{decoded_views}},
{{current_segments}},
tagged_views AS (
  SELECT v."partition", v."offset", v.arrival, v.ts_raw, v.item_id, v.user_id, c.cluster_id
  FROM decoded_views v JOIN current_segments c USING (user_id)
  WHERE v.valid
)
