view_input AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_start, key, value ORDER BY "partition", "offset") AS rn
    FROM (SELECT *, to_timestamp(((epoch_us(arrival) // 1000000) * 1000000) / 1000000) AS batch_start FROM view_messages)
  ) WHERE rn = 1
),
{{decoded_views}},
{{current_segments}},
counted_views AS (
  SELECT v."partition", v."offset", v.arrival, v.ts_raw, v.item_id, v.user_id, c.cluster_id
  FROM decoded_views v JOIN current_segments c USING (user_id)
  WHERE v.valid
)
