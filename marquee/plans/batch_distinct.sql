SELECT batch_start, "partition", "offset", key, value FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_start, key, value ORDER BY "partition", "offset") AS rn
  FROM (SELECT *, to_timestamp(((epoch_us(arrival) // 1000000) * 1000000) / 1000000) AS batch_start FROM view_messages)
) WHERE rn = 1
