SELECT batch_start, "partition", "offset", value FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY "partition", "offset") AS rn
  FROM (SELECT *, to_timestamp(((epoch_us(arrival) // 15000000) * 15000000) / 1000000) AS batch_start FROM rating_messages)
) WHERE rn = 1
